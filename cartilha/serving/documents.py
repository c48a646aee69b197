"""Serving documents for applications: one per indicator, and one history document per municipality."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BUSINESS_KEY, PERIOD_START, TOTAL_NETWORK
from cartilha.gold.marts import build_municipality_indicator
from cartilha.gold.series import compute_yearly_rates
from cartilha.monitoring.audit import audited, finding_task_name
from cartilha.operators.winners import least_per_key
from cartilha.serving.stores import (
    Collection,
    DocumentStore,
    LakehouseStore,
    read_collection,
)
from cartilha.session import run_concurrently, materialize
from cartilha.silver.approval import (
    build_approved_records,
    read_gated_records,
    get_published_records,
)
from cartilha.silver.enrichment import IS_VALID_TARGET
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse

INDICATORS = Collection("indicador_municipio", BUSINESS_KEY, partition_by=["ano"])
HISTORIES = Collection("municipality_history", ["id_municipio"])


def build_indicator_documents(mart: DataFrame) -> DataFrame:
    """Deduplicate the mart by business key. If a municipality has several states, keep the one with the most records."""
    ranked = mart.withColumn("scarcity", F.negative("quantidade_registros"))
    return (
        least_per_key(ranked, BUSINESS_KEY, ["scarcity", "sigla_uf"])
        .select(*mart.columns)
        .drop("updated_at")
    )


def build_history_documents(
    municipalities: DataFrame, rates: DataFrame, municipal_targets: DataFrame
) -> DataFrame:
    """Nest results and targets under each registered municipality. Both arrays grow only with the number of years."""
    results = rates.groupBy("id_municipio").agg(
        F.expr("sort_array(collect_list(struct(ano, rede, rate))) AS results")
    )
    targets = (
        municipal_targets.where(IS_VALID_TARGET)
        .groupBy("id_municipio")
        .agg(F.expr("sort_array(collect_set(struct(ano, meta))) AS targets"))
    )
    nested = municipalities.join(results, "id_municipio", "left").join(
        targets, "id_municipio", "left"
    )
    latest = F.expr(f"array_max(filter(results, it -> it.rede = {TOTAL_NETWORK}))")
    return nested.withColumn("latest", latest).selectExpr(
        "id_municipio",
        "nome",
        "sigla_uf",
        "coalesce(results, array()) AS results",
        "coalesce(targets, array()) AS targets",
        "latest.ano AS latest_ano",
        "latest.rate AS latest_rate",
    )


def serving_document_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: datetime = PERIOD_START,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Upsert the municipality mart into the document store by key, without truncating the collection.

    `store` defaults to the lakehouse store. When the inputs are plain tables, that store is first seeded with the
    mart built from data before `since`. Returns its documents, each marked as inserted or updated by this run, or
    kept from an earlier publication. For external stores, returns the documents that were sent, with a null `action`.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    default_store = LakehouseStore(lake)
    documents = build_indicator_documents(
        build_municipality_indicator(get_published_records(inputs, lake, arranged=True))
    )
    if (
        store is None
        and not default_store.has(INDICATORS)
        and read_gated_records(inputs, lake) is None
    ):
        records = build_approved_records(
            inputs, inputs.bronze().before(since), arranged=True
        )
        seed_documents = build_indicator_documents(
            build_municipality_indicator(records)
        )
        seed_store = partial(
            default_store.upsert,
            INDICATORS,
            seed_documents,
            f"before {since.isoformat()}",
        )
        documents, _ = run_concurrently(
            spark, partial(materialize, documents), seed_store
        )

    store = store or default_store
    with audited(lake, finding_task_name("upserts", INDICATORS.name)) as attempt:
        attempt.rows_read = attempt.rows_written = store.upsert(
            INDICATORS, documents, lake.run_id
        )
    action = (
        F.when(F.col("last_publication") != lake.run_id, "kept")
        .when(F.col("first_publication") != lake.run_id, "updated")
        .when(F.col("first_publication") == lake.run_id, "inserted")
    )
    return read_collection(store, INDICATORS, documents).select(
        *documents.columns, action.alias("action")
    )


def serving_municipality_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Publish one nested document per registered municipality, with its yearly results and targets."""
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    rates = compute_yearly_rates(get_published_records(inputs, lake))
    documents = build_history_documents(
        inputs["municipio"], rates, inputs["meta_municipio"]
    )
    store = store or LakehouseStore(lake)
    store.upsert(HISTORIES, documents, lake.run_id)
    return read_collection(store, HISTORIES, documents).select(*documents.columns)
