from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from fieldgrade.cluster import CHECKPOINT_DIR_KEY, get_shared_dir
from fieldgrade.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests run many small plans, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to check that results ignore the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "outputs")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that every lookup uses the large-table code path."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shared(spark, tmp_path):
    """Point the shared directory at a per-test path so that the test can inspect job output."""
    original_dir = get_shared_dir(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path / "shared"))
    yield tmp_path / "shared"
    spark.conf.set(CHECKPOINT_DIR_KEY, original_dir)


@pytest.fixture
def untuned(spark):
    """Return a session without the library's runtime settings, as a caller might supply."""
    return spark.newSession()


@pytest.fixture
def counting_reads(spark):
    """Return a function that instruments a DataFrame with an accumulator counting row reads."""

    def with_read_counter(df):
        read_count = spark.sparkContext.accumulator(0)

        def record_read():
            read_count.add(1)
            return True

        return df.where(udf(record_read, "boolean").asNondeterministic()()), read_count

    return with_read_counter


@pytest.fixture
def stage_sizes(spark, request):
    """Yield a function that returns the task count of each stage the test has run so far."""
    sc = spark.sparkContext
    job_group = request.node.nodeid
    tracker = sc.statusTracker()

    def get_task_counts():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return [stage.numTasks for stage in stages if stage]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
