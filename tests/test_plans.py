"""Tests for physical plan properties that keep the jobs efficient at scale."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import inputs
from tests.support.compare import assert_rows
from tests.support.inputs import at
from tests.support.markup import make_kicker_page
from tests.support.page_by_page import get_latest_fetches
from yardbook.operators import bloom, latest
from yardbook.plans.crawl import audit
from yardbook.plans.forecasts import consensus
from yardbook.plans.pages import extraction, games, publishing, validation
from yardbook.plans.results import records
from yardbook.runtime import materialize, new_scratch_path, repartition_if_small
from yardbook.sites import bypos, sheets


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def untruncated_plans(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def large_input(set_conf):
    """Disable auto-broadcast so no table counts as small and plans match those at scale."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "job",
    [
        validation.header_checks,
        validation.header_drift_history,
        validation.grid_masked_row_counts,
        games.game_link_discovery,
        games.player_positions,
        games.team_game_totals,
        games.box_score_reconciliation,
        *(job for job in extraction.JOBS if job is not extraction.extract_tables),
    ],
)
def test_pages_are_parsed_by_single_arrow_udf(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


def test_site_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(games.player_positions(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(site,box\)", plan)


@pytest.mark.parametrize(
    "job",
    [
        games.game_link_discovery,
        games.team_game_totals,
        validation.header_checks,
        validation.header_drift_history,
        validation.grid_masked_row_counts,
    ],
)
def test_html_is_shuffled_only_for_flagged_fetches(spark, data_root, large_input, job):
    df = job(spark, str(data_root / "sf0.01"))
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (\w+\(\w+)", plan
    )
    html_exchanges = [
        partitioning for columns, partitioning in exchanges if "html#" in columns
    ]
    assert exchanges and not any("page#" in columns for columns, _ in exchanges)
    if job is validation.header_drift_history:
        assert not html_exchanges
    else:
        assert html_exchanges == ["hashpartitioning(page_id"] * 2
        partial_dedup_pattern = (
            r"hashpartitioning\(page_id.*\n.*WindowGroupLimit .* Partial"
        )
        assert re.search(partial_dedup_pattern, get_physical_plan(df))


@pytest.mark.parametrize("size", ["small", "large", "more than the filter holds"])
def test_only_latest_fetches_are_parsed(frame, layouts, request, monkeypatch, size):
    if size != "small":
        request.getfixturevalue("large_input")
    if size == "more than the filter holds":
        monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    rng = random.Random(3)
    observation = Observation()
    parse = sheets.parse_pages
    fetches = [
        make_kicker_page(
            "Al", league_id=rng.randrange(90), fetched_at=at(rng.randrange(3))
        )
        | rng.choice([{}, {}, {}, {"html": None}])
        for _ in range(200)
    ]
    ids = F.sort_array(F.collect_list("page_id")).alias("ids")
    monkeypatch.setattr(
        sheets,
        "parse_pages",
        lambda df, selectors: parse(df.observe(observation, ids), selectors),
    )
    pages = frame("stored_pages", *fetches, *fetches[:40])
    validated = sheets.check_and_materialize(pages, bypos.reader(layouts))
    expected = sorted(page["page_id"] for page in get_latest_fetches(fetches))
    assert observation.get["ids"] == expected
    assert_rows(validated.select("page_id"), zip(expected))


def test_single_scan_finds_superseded_and_duplicate_fetches(
    frame, large_input, monkeypatch
):
    captured, original = [], latest.materialize_table
    monkeypatch.setattr(
        latest, "materialize_table", lambda df: captured.append(df) or original(df)
    )
    older, newer = (make_kicker_page("Al", page_id=n, fetched_at=at(n)) for n in (1, 2))
    duplicate = make_kicker_page("Al", page_id=3, league_id=9)
    pages = sheets.current_pages(
        frame("stored_pages", older, newer, duplicate, duplicate)
    )
    assert get_physical_plan(captured[0]).count("FileScan") == 1
    assert_rows(captured[0], [(1, False, 1), (3, True, 2)])
    assert_rows(pages.select("page_id"), [(2,), (3,)])


def test_weekly_run_does_not_shuffle_valid_html(
    spark, make_tables, large_input, monkeypatch
):
    def get_shuffle_file_sizes() -> dict[str, int]:
        disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
        folders = map(Path, disk_manager.localDirsString())
        files = (file for folder in folders for file in folder.glob("*/shuffle_*.data"))
        return {
            file.name: spark._jvm.java.io.File(str(file)).length() for file in files
        }

    monkeypatch.setattr(sheets, "MAX_BROADCAST_WEEKS", 0)
    older = make_kicker_page("Bo", "Cy", page_id=1)
    page = make_kicker_page("Al", page_id=2)
    padding = random.Random(0).randbytes(1_000_000)
    page["html"] += f"<!-- {padding.hex()} -->"
    data_dir = make_tables(
        stored_pages=[older, page], scrape_runs=[inputs.make_request("bypos")]
    )
    before = get_shuffle_file_sizes()
    assert publishing.all_sites_weekly_run(spark, data_dir).first()["row_count"] == 1
    new_bytes = sum(
        size for name, size in get_shuffle_file_sizes().items() if name not in before
    )
    assert 0 < new_bytes < len(padding) / 10


def test_merge_scans_each_table_once_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(records.natural_outer_merge(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        3,
        1,
        0,
    )


def test_url_audit_prunes_html_column(spark, small_dir):
    assert "html" not in get_physical_plan(audit.url_context_audit(spark, small_dir))


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(consensus.weekly_position_ranks(spark, small_dir)),
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_if_small(spark.range(10, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**10))
    )


def test_scratch_data_uses_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", None)
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage
    assert new_scratch_path(spark, "test").startswith(
        root or spark.sparkContext.getCheckpointDir()
    )
