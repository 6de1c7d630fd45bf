"""Convert text rows with different layouts into one wide, typed table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.arrays import nested_literal
from yardbook.functions.text import to_double, to_type
from yardbook.sites.catalog import BOX, Site
from yardbook.sites.sheets import ROW_DETAIL_COLUMNS
from yardbook.sources.layouts import Layouts

TEXT_COLUMNS = [*ROW_DETAIL_COLUMNS, "opp"]
# Results are integer counts, except for these ratios and for sacks, which two players can share.
FRACTIONAL_RESULT_COLUMNS = ["pass_rate", "def_sack", "kr_avg", "pr_avg", "punt_avg"]


def column_type(site: Site, name: str) -> str:
    """Return the Spark type of a site's output column."""
    if name in TEXT_COLUMNS:
        return "string"
    if name == "page_week":
        return "int"
    return (
        "bigint" if site == BOX and name not in FRACTIONAL_RESULT_COLUMNS else "double"
    )


@dataclass(frozen=True)
class WideTable:
    """The merged schema of several layouts.

    ``types`` maps each column to its Spark type; ``places`` lists each layout's columns in order.
    """

    types: dict[str, str]
    labels: dict[str, str]
    places: dict[str, list[str]]

    @property
    def statistics(self) -> list[str]:
        return [name for name in self.types if name not in [*TEXT_COLUMNS, "page_week"]]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    def only(self, *names: str) -> "WideTable":
        return replace(self, types={name: self.types[name] for name in names})

    def statistics_only(self) -> "WideTable":
        return self.only(*self.statistics)

    def melt(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        """Unpivot each sheet row to ``stat`` and ``stat_value``, one row per layout statistic."""
        stats_by_layout = {
            code: [
                {"at": index, "stat": name}
                for index, name in enumerate(names)
                if name in self.statistics
            ]
            for code, names in self.places.items()
        }
        stats = nested_literal(
            stats_by_layout, "map<string, array<struct<at int, stat string>>>"
        )
        value = to_double(F.get("cells", "at")).alias("stat_value")
        return rows.select("*", F.inline(stats[F.col("layout_code")])).select(
            *id_columns, "stat", value
        )

    def fill(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        """Map each sheet row's cells to output columns by their position in its layout.

        Details extracted from markup take precedence over cell text. Columns outside a row's
        layout are null. All layouts share one projection, so no union or join is needed.
        """
        typed_arrays, select_exprs = self._projection
        return rows.withColumns(typed_arrays).selectExpr(*id_columns, *select_exprs)

    @cached_property
    def _projection(self) -> tuple[dict[str, Column], list[str]]:
        """One array per data type, and the expressions that select columns from those arrays.

        Grouping by type avoids generating parsing code for every column.
        """
        columns_by_type: dict[str, list[str]] = {}
        select_exprs = []
        for name, data_type in self.types.items():
            same_type_columns = columns_by_type.setdefault(data_type, [])
            expr = f"_{data_type}[{len(same_type_columns)}]"
            expr = f"coalesce({name}, {expr})" if name in ROW_DETAIL_COLUMNS else expr
            select_exprs.append(f"{expr} AS `{name}`")
            same_type_columns.append(name)
        return {
            f"_{dtype}": self._values(names, dtype)
            for dtype, names in columns_by_type.items()
        }, select_exprs

    def _values(self, names: list[str], data_type: str) -> Column:
        indexes_by_layout = {
            code: [columns.index(name) if name in columns else None for name in names]
            for code, columns in self.places.items()
        }
        cell_indexes = nested_literal(indexes_by_layout, "map<string, array<int>>")[
            F.col("layout_code")
        ]
        return F.transform(
            cell_indexes, lambda index: to_type(F.get("cells", index), data_type)
        )


def wide_table(
    layouts: Layouts,
    site: Site,
    leading_columns: Sequence[str],
    codes: Sequence[str] | None = None,
) -> WideTable:
    """Define a table with ``leading_columns``, then the layouts' columns in first-seen order.

    ``codes`` selects the layouts and defaults to all of the site's layouts, in crawl order.
    """
    site_layouts = layouts.of(site.name)
    codes = [*site.pos_codes, *site_layouts] if codes is None else codes
    columns_by_layout = {
        code: [c.out_column for c in site_layouts[code]]
        for code in codes
        if code in site_layouts
    }
    names = [
        *leading_columns,
        *(name for columns in columns_by_layout.values() for name in columns),
    ]
    labels = layouts.out_labels(site.name)
    types = {name: column_type(site, name) for name in names}
    return WideTable(types, {name: labels[name] for name in names}, columns_by_layout)
