"""Build column labels from header rows and validate them against the expected labels."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.arrays import bind, index_of, drop_first

LabelMatcher = Callable[[Column, Column], Column]


def flatten_levels(levels: Column) -> Column:
    """Join equal-width header levels top-down with ``_``. Empty input gives an empty array."""

    def append_level(acc: Column, level: Column) -> Column:
        return F.zip_with(
            acc, level, lambda upper, lower: F.concat_ws("_", upper, lower)
        )

    return F.aggregate(levels, F.array().cast("array<string>"), append_level)


def add_duplicate_suffix(label: Column, prior_count: Column, dotted: bool) -> Column:
    """Add a numeric suffix to a duplicate label, given its number of prior occurrences."""
    suffix = [F.lit("."), prior_count] if dotted else [prior_count + 1]
    return F.when(prior_count > 0, F.concat(label, *suffix)).otherwise(label)


def number_repeats(labels: Column, dotted: bool = False) -> Column:
    """Rename duplicate labels to ``a, a2, a3``, or to ``a, a.1, a.2`` if ``dotted`` is set."""

    def suffix_entry(entry: Column, prior_count: Column) -> Column:
        label = add_duplicate_suffix(entry["label"], prior_count, dotted)
        return F.struct(entry["place"].alias("place"), label.alias("label"))

    def add_suffixes(by_label: Column) -> Column:
        entries = F.zip_with(
            by_label, _count_preceding_duplicates(by_label["label"]), suffix_entry
        )
        return F.sort_array(entries)["label"]

    def deduplicate(bound: Column) -> Column:
        indexed = F.transform(
            bound, lambda x, i: F.struct(x.alias("label"), i.alias("place"))
        )
        has_duplicates = F.size(F.array_distinct(bound)) < F.size(bound)
        return F.when(
            has_duplicates, bind(F.sort_array(indexed), add_suffixes)
        ).otherwise(bound)

    return bind(labels, deduplicate)


def _count_preceding_duplicates(items: Column) -> Column:
    """Count the preceding duplicates of each item in a sorted, non-empty array."""

    def find_run_boundaries(bound: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(bound))
        return F.filter(
            indices, lambda i: ~F.get(bound, i).eqNullSafe(F.get(bound, i - 1))
        )

    def index_within_runs(starts: Column) -> Column:
        lengths = F.transform(
            drop_first(starts, 1), lambda stop, i: stop - F.get(starts, i)
        )
        return F.flatten(
            F.transform(lengths, lambda length: F.sequence(F.lit(0), length - 1))
        )

    return bind(bind(items, find_run_boundaries), index_within_runs)


def get_value_by_label(labels: Column, cells: Column, label: Column | str) -> Column:
    """Return the cell for the first matching label; null if none match or the row is too short."""
    return F.get(cells, index_of(labels, label))


def equals(label: Column, expected: Column) -> Column:
    """Check whether the label matches ``expected`` exactly."""
    return label == expected


def equals_in_upper_case(label: Column, expected: Column) -> Column:
    """Compare the uppercased label with ``expected``, for sites with inconsistent casing."""
    return F.upper(label) == expected


def contains_in_any_case(label: Column, expected: Column) -> Column:
    """Match by case-insensitive substring, allowing extra text such as an empty upper level."""
    return F.contains(F.upper(label), F.upper(expected))


def find_first_mismatch(
    labels: Column, expected: Column, matcher: LabelMatcher
) -> Column:
    """Return the 1-based position of the first mismatched, missing or extra label; 0 if none."""
    matches = F.zip_with(
        labels, expected, lambda a, b: F.coalesce(matcher(a, b), F.lit(False))
    )
    return F.array_position(matches, False).cast("int")


def all_labels_match(labels: Column, expected: Column, matcher: LabelMatcher) -> Column:
    """Check whether both arrays have the same length and match pairwise. Never returns null."""
    return find_first_mismatch(labels, expected, matcher).eqNullSafe(0)
