"""Map team codes to club names."""

from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession

from yardbook.functions.arrays import nested_literal
from yardbook.runtime import collect_small
from yardbook.sources.tables import read_table

MAX_TEAM_CODES = 1_000

# The codes that box scores use for the 32 professional clubs, former cities included.
PROFESSIONAL_CLUBS = {
    "ARI": "Cardinals",
    "ARZ": "Cardinals",
    "ATL": "Falcons",
    "BAL": "Ravens",
    "BUF": "Bills",
    "CAR": "Panthers",
    "CHI": "Bears",
    "CIN": "Bengals",
    "CLE": "Browns",
    "CLV": "Browns",
    "DAL": "Cowboys",
    "DEN": "Broncos",
    "DET": "Lions",
    "GB": "Packers",
    "GNB": "Packers",
    "HOU": "Texans",
    "HST": "Texans",
    "IND": "Colts",
    "JAC": "Jaguars",
    "JAX": "Jaguars",
    "KAN": "Chiefs",
    "LAC": "Chargers",
    "LAR": "Rams",
    "LV": "Raiders",
    "LVR": "Raiders",
    "MIA": "Dolphins",
    "MIN": "Vikings",
    "NE": "Patriots",
    "NO": "Saints",
    "NOR": "Saints",
    "NWE": "Patriots",
    "NYG": "Giants",
    "NYJ": "Jets",
    "OAK": "Raiders",
    "PHI": "Eagles",
    "PIT": "Steelers",
    "SD": "Chargers",
    "SDG": "Chargers",
    "SEA": "Seahawks",
    "SF": "49ers",
    "SFO": "49ers",
    "STL": "Rams",
    "TAM": "Buccaneers",
    "TB": "Buccaneers",
    "TEN": "Titans",
    "WAS": "Football Team",
}


@dataclass(frozen=True)
class ClubLookup:
    """A lookup from team code to club name, defaulting to the professional clubs.

    It uses a map expression rather than a join, so it also works inside arrays and on streams.
    """

    by_code: dict[str, str] = field(default_factory=PROFESSIONAL_CLUBS.copy)

    def __hash__(self) -> int:
        return hash(frozenset(self.by_code.items()))

    def of(self, team_code: Column) -> Column:
        """Return the club name for an exact match on ``team_code``, or null."""
        return nested_literal(self.by_code, "map<string, string>")[team_code]


def read_clubs(spark: SparkSession, data_dir: str) -> ClubLookup:
    """Load the team_codes table, which all leagues share."""
    rows = collect_small(
        read_table(spark, data_dir, "team_codes"), MAX_TEAM_CODES, "team codes"
    )
    return ClubLookup({row.team: row.club for row in sorted(rows)})
