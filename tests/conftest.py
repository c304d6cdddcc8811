from concurrent.futures import ThreadPoolExecutor

import hypothesis
import pytest

from tests.awkward_tables import TABLES
from tests.support import get_sample_dir, write_parquet_file
from trendmood.operators.lookup import BROADCAST_SETTING
from trendmood.session import build_session
from trendmood.sources.tables import table_path
from trendmood.workspace import materialize

hypothesis.settings.register_profile(
    "beside spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session whose zone changes to summer time within the test data, which must not matter."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    for table, build in TABLES.items():
        write_parquet_file(table_path(folder, table), table, build())
    return folder


@pytest.fixture(scope="session")
def data_dirs(awkward_dir):
    return {"sample": get_sample_dir("sf0.01"), "awkward": awkward_dir}


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def _needs_result(item) -> bool:
    return "result" in item.fixturenames


def pytest_collection_modifyitems(items):
    """Tests of a report's result come last, since the results are computed meanwhile."""
    items.sort(key=_needs_result)


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, spark, data_dirs):
    """Run the selected tests' reports side by side: on small tables one leaves most cores idle."""

    def run(report, folder):
        return materialize(report(spark.newSession(), folder), report.__name__)

    chosen = (
        item.callspec.params for item in request.session.items if _needs_result(item)
    )
    wanted = dict.fromkeys(
        (params["report"], data_dirs[params["data_dir"]]) for params in chosen
    )
    pool = ThreadPoolExecutor(2)
    yield {pair: pool.submit(run, *pair) for pair in wanted}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, report, data_dir):
    """What the test's `report` returns on `data_dir`."""
    return pending_results[report, data_dir].result()


@pytest.fixture(scope="session")
def text_files(tmp_path_factory):
    """The paths of the awkward train lines, test lines and stop list as text files."""
    folder = tmp_path_factory.mktemp("text")
    named_lines = [row[1:] for row in TABLES["corpus_lines"]()]
    named_lines += [("stop", line) for _, line in TABLES["stopword_lines"]()]
    for name, line_end in (("train", "\n"), ("test", "\r\n"), ("stop", "\n")):
        lines = (line for owner, line in named_lines if owner == name)
        (folder / name).write_bytes(line_end.join(lines).encode())
    return [str(folder / name) for name in ("train", "test", "stop")]


@pytest.fixture
def configure(spark):
    """Change session settings for one test."""
    earlier = {}

    def set_value(key, value):
        earlier.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_value
    for key, value in earlier.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Make small tables take the paths of large ones: hardly any broadcast, and many tasks."""
    configure(BROADCAST_SETTING, 300)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
