import uuid

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tillstream.llm import parcels, substrings
from tillstream.llm.queries import resolve_tokenizer_path


@pytest.fixture(scope="session")
def odd(spark):
    """Return a DataFrame of edge-case documents.

    Covers null IDs and texts, blank and very long texts, duplicate rows and IDs, and conflicting column names.
    """
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def empty(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to reference token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def wide_stages(spark):
    """Pin shuffles to 16 partitions and yield a function that counts the stages with at least 16 completed tasks."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_wide_stages():
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            info.numCompletedTasks >= 16
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield count_wide_stages
    sc.setLocalProperty("spark.jobGroup.id", None)
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_buckets(monkeypatch):
    """Lower the size limits so that a small corpus uses dozens of buckets, two per task, and a two-stage shuffle."""
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 8)
    monkeypatch.setattr(substrings, "FAN_OUT", 8)
    monkeypatch.setattr(substrings, "_REPLIES_AT_A_TIME", 5)
