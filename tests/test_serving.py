"""Test publishing documents to the lakehouse store and to remote stores."""

import json
import sys
import uuid
from contextlib import contextmanager
from unittest.mock import MagicMock

from cartilha import jobs
from cartilha.serving.remote import RemoteStore, create_mongo_store
from cartilha.serving.stores import Collection, LakehouseStore
from tests.support import assert_same_rows, rows_of, stored, values

RATES = Collection("rates", ["code"])


def test_upsert_writes_nulls_and_keeps_unmatched_documents(spark, lake):
    store = LakehouseStore(lake)
    initial_df = spark.createDataFrame(
        [("a", 0.1), ("b", 0.2)], "code string, rate double"
    )
    updates_df = spark.createDataFrame(
        [("b", None), ("c", 0.3), ("d", 0.4)], initial_df.schema
    )
    assert store.read(RATES, initial_df.schema).isEmpty()
    assert [
        store.upsert(RATES, initial_df, "one"),
        store.upsert(RATES, updates_df, "two"),
    ] == [2, 3]
    documents_df = store.read(RATES, initial_df.schema)
    assert values(documents_df, *documents_df.columns) == [
        ("a", 0.1, "one", "one"),
        ("b", None, "one", "two"),
        ("c", 0.3, "two", "two"),
        ("d", 0.4, "two", "two"),
    ]


def test_publishing_mart_is_idempotent(spark, awkward, lake):
    initial_rows = rows_of(jobs.serving_document_upsert(spark, awkward, lake))
    assert_same_rows(jobs.serving_document_upsert(spark, awkward, lake), initial_rows)
    upsert_count = sum(row["action"] != "kept" for row in initial_rows)
    metrics = values(
        stored(lake, "observability.run_metrics"), "task_name", "rows_written"
    )
    assert metrics == [("monitor:upserts:indicador_municipio", upsert_count)]


def test_publishing_histories_is_idempotent(spark, awkward, lake):
    expected = rows_of(jobs.serving_municipality_history(spark, awkward, lake))
    jobs.serving_municipality_history(spark, awkward, lake)
    assert_same_rows(
        map(
            json.loads,
            values(stored(lake, "gold.municipality_history_documents"), "document"),
        ),
        expected,
    )


def test_remote_store_writes_bounded_batches_from_executors(spark, tmp_path):
    @contextmanager
    def connect(collection):
        yield lambda pairs: (tmp_path / f"{collection}-{uuid.uuid4()}.json").write_text(
            json.dumps(pairs)
        )

    documents_df = spark.range(25, numPartitions=2).selectExpr(
        "id AS code", "double(NULL) AS rate"
    )
    assert RemoteStore(connect, bulk_size=10).upsert(RATES, documents_df, "one") == 25
    batches = [json.loads(path.read_text()) for path in tmp_path.glob("rates-*.json")]
    assert sorted(map(len, batches)) == [2, 3, 10, 10]
    upserts = sorted(
        (pair for batch in batches for pair in batch), key=lambda pair: pair[0]["code"]
    )
    assert upserts == [
        [{"code": code}, {"code": code, "rate": None}] for code in range(25)
    ]


def test_mongo_store_sends_unordered_keyed_upserts_to_uri_from_env(monkeypatch):
    # pymongo is mocked, and the URI is a dummy value.
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    monkeypatch.setenv("SERVING_URI", "mongodb://example.invalid")
    with create_mongo_store("literacy", "SERVING_URI").connect("rates") as bulk_upsert:
        bulk_upsert([({"code": 1}, {"code": 1, "rate": None})])

    pymongo.MongoClient.assert_called_once_with("mongodb://example.invalid")
    pymongo.UpdateOne.assert_called_once_with(
        {"code": 1}, {"$set": {"code": 1, "rate": None}}, upsert=True
    )
    collection = pymongo.MongoClient().__enter__()["literacy"]["rates"]
    collection.bulk_write.assert_called_once_with([pymongo.UpdateOne()], ordered=False)


def test_serving_jobs_accept_custom_store(spark, awkward, lake):
    store = MagicMock()
    store.upsert.side_effect = (
        lambda collection, documents, publication: documents.count()
    )
    for job in (
        jobs.serving_document_upsert,
        jobs.serving_municipality_history,
        jobs.stream_serving_indicator,
    ):
        result_df = job(spark, awkward, lake, store=store)
        assert result_df.count() == store.upsert.call_args.args[1].count() > 0
    assert not [name for name in lake.table_names() if name.endswith("_documents")]
