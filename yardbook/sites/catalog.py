"""URL templates and weekly output file names for the five sites."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROOT_SETTING = "spark.yardbook.root"


@dataclass(frozen=True)
class Site:
    """A source site. ``path`` is the URL template for the seed pages of a weekly crawl."""

    name: str
    path: str
    file_name: str
    pos_codes: tuple[str, ...] = ()

    @property
    def root(self) -> str:
        """The site's base URL, from the session's ``spark.yardbook.root.<name>`` setting."""
        config_key = f"{ROOT_SETTING}.{self.name}"
        default = f"https://{self.name}.example"
        return SparkSession.active().conf.get(config_key, default).rstrip("/")

    @property
    def has_team_pages(self) -> bool:
        return "{team_no}" in self.path

    def owns_row(self) -> Column:
        """Return whether a row's ``site`` column matches this site."""
        return F.col("site") == self.name


SINGLE = Site("single", "/projections/", "projections_{season}_{week}_single.csv")
BYPOS = Site(
    "bypos",
    "/projections?pos={pos_code}&week={week_no}",
    "projections/projections_{season}_{week:02d}_bypos.csv",
    ("qb", "flex", "pk", "td", "flexidp"),
)
PAGED = Site(
    "paged",
    "/projections?offset=1&position={pos_code}&season={season}&week={week_no}",
    "projections/projections_{season}_{week:02d}_paged.csv",
    ("0", "7", "8"),
)
GRID = Site(
    "grid",
    "/projections?position={pos_code}&team={team_no}&season={season}"
    "&seasontype={season_type}&week={week_no}",
    "projections/projections_{season}_{week}_grid.csv",
    ("2", "3", "4", "5", "6", "7", "9", "10", "11"),
)
BOX = Site(
    "box", "/years/{season}/week_{week_no}.htm", "historical_{season}_{week}_box.csv"
)

SITES = (SINGLE, BYPOS, PAGED, GRID, BOX)


def is_known_site() -> Column:
    """Return whether a row's ``site`` exactly matches one of the five site names."""
    return F.col("site").isin([site.name for site in SITES])


def per_site(value_fn: Callable[[Site], Column]) -> Column:
    """Return the result of ``value_fn`` for each row's site, or null for an unknown site."""
    return F.coalesce(*(F.when(site.owns_row(), value_fn(site)) for site in SITES))
