"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import os
import time

import pyarrow.parquet as pq
import pytest

from gapfit.operators.regression import LinearModel
from gapfit.plans.housing import fit_logerror
from gapfit.plans.ingestion import LoadedLines, load_transactions
from gapfit.queries.inputs import load_sales
from gapfit.session import configured
from gapfit.sources.tables import load, load_stream
from gapfit.streaming import jobs
from tests.helpers import assert_rows_equal, rows, without_broadcasts

# Maps each job to its streaming source table and the names of its static inputs.
JOBS = {
    jobs.ingest_transactions: ("transaction_lines", []),
    jobs.score_transactions: ("transactions_2017", ["properties", "model"]),
    jobs.monitor_monthly_error: ("transactions_2017", ["properties", "model"]),
    jobs.profile_parcels: ("properties_2017", []),
    jobs.count_sold_codes: ("transactions_2017", ["properties"]),
    jobs.refit_logerror: ("transactions_2017", ["properties"]),
}


@pytest.fixture(scope="module")
def fixed_inputs(spark, small_dir):
    model = fit_logerror(load_sales(spark, small_dir, 2016))
    return {"properties": load(spark, small_dir, "properties_2017"), "model": model}


def remove_last_commit(table_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = table_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize("job", JOBS)
def test_resumed_job_has_exactly_once_semantics(
    spark, small_dir, fixed_inputs, tmp_path, job
):
    table_name, input_names = JOBS[job]

    def run_job(data_dir, output_name):
        stream_df = load_stream(spark, str(data_dir), table_name, max_files_per_batch=1)
        static_args = [fixed_inputs[name] for name in input_names]
        return (
            job(stream_df, *static_args, str(tmp_path / output_name))
            .catch_up()
            .drop("moments")
        )

    def write_input_file(part):
        pq.write_table(
            source.take(list(range(part, len(source), 3))),
            input_dir / f"{part}.parquet",
        )

    source = pq.read_table(f"{small_dir}/{table_name}.parquet")
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    write_input_file(2)
    partial_rows = rows(run_job(tmp_path, "resumed"))
    remove_last_commit(tmp_path / "resumed")
    write_input_file(0)
    write_input_file(1)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(input_dir / "1.parquet", (one_year_ago, one_year_ago))
    with without_broadcasts(spark):
        expected_rows = rows(run_job(small_dir, "at-once"))
    assert partial_rows and sorted(map(repr, partial_rows)) != sorted(
        map(repr, expected_rows)
    )
    assert_rows_equal(run_job(tmp_path, "resumed"), expected_rows, rel=1e-8)


def test_streaming_quarantine_matches_batch_load(spark, small_dir, tmp_path):
    stream_df = load_stream(spark, small_dir, "transaction_lines")
    stream_result = LoadedLines(
        jobs.ingest_transactions(stream_df, f"{tmp_path}/stream").catch_up()
    )
    batch_result = load_transactions(
        load(spark, small_dir, "transaction_lines"), f"{tmp_path}/batch"
    )
    assert not batch_result.quarantined().isEmpty()
    assert_rows_equal(stream_result.quarantined(), rows(batch_result.quarantined()))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_lines_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates_df = spark.range(50_000, numPartitions=4).selectExpr(
        "'sales.csv' AS file_name", "2L AS line_no", "'1,0.5,' AS line_text"
    )
    duplicates_df.write.parquet(f"{tmp_path}/transaction_lines.parquet")
    stream_df = load_stream(spark, str(tmp_path), "transaction_lines")
    job = jobs.ingest_transactions(stream_df, f"{tmp_path}/loaded")
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert rows(LoadedLines(job.read()).accepted()) == [("sales.csv", 2, 1, 0.5, None)]


def test_streaming_join_splits_skewed_partition(spark, tmp_path):
    sales_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS parcelid", "rand(1) AS logerror"
    )
    sales_df.write.parquet(f"{tmp_path}/transactions_2017.parquet")
    stream_df = load_stream(spark, str(tmp_path), "transactions_2017")
    parcels_df = spark.range(90_000).toDF("parcelid")
    model = LinearModel(0.0, {}, {}, 1, 0.0)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with without_broadcasts(spark), configured(spark, skew_join_conf):
        job = jobs.score_transactions(
            stream_df, parcels_df, model, f"{tmp_path}/scored"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert "skew=true" in query._jsq.explainInternal(False)
    assert job.read().count() == 90_000


@pytest.mark.parametrize("job", JOBS)
def test_job_output_is_readable_without_input_files(spark, fixed_inputs, tmp_path, job):
    table_name, input_names = JOBS[job]
    (tmp_path / f"{table_name}.parquet").mkdir()
    stream_df = load_stream(spark, str(tmp_path), table_name)
    result_df = job(
        stream_df, *(fixed_inputs[name] for name in input_names), f"{tmp_path}/out"
    ).catch_up()
    assert (
        result_df.where("train_rows > 0") if job is jobs.refit_logerror else result_df
    ).isEmpty()
