import pytest

from tests.support.session import DATA_SETS, data_folder, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(params=DATA_SETS)
def data_dir(request):
    return data_folder(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark SQL config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            key = "spark.sql." + name.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
