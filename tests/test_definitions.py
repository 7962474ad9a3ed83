"""Verify that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourbridge.catalog import jobs
from hourbridge.definitions import defined_results
from tests.builders import write_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql_definition, settings

JOBS_WITH_SQL_DEFINITIONS = sorted(jobs().keys() & defined_results().keys())


def checked(spark, data_dir):
    """Return a completed future for each job's SQL comparison. The jobs are small, so they run concurrently."""

    def check_job(name):
        return assert_matches_sql_definition(
            jobs()[name](spark, str(data_dir)), data_dir, name
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_job, name) for name in JOBS_WITH_SQL_DEFINITIONS
        }


@pytest.fixture(scope="module")
def on_samples(spark, samples):
    return checked(spark, samples / "sf0.01")


@pytest.fixture(scope="module")
def on_messy_tables(spark, messy):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        return checked(spark, messy)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return checked(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_messy_tables_with_large_data_conf_and_non_utc_time_zone(
    on_messy_tables, name
):
    assert on_messy_tables[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
