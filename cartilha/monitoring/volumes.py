"""Record table row counts for every layer in the audit log."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cartilha.monitoring import audit
from cartilha.session import run_concurrently
from cartilha.sources.lakehouse import Lakehouse

MONITORED_TABLES = (
    "bronze.avaliacao_alfabetizacao",
    "bronze.eventos_streaming",
    "bronze.meta_brasil",
    "silver.medicoes_alfabetizacao",
    "gold.indicador_municipio",
    "gold.resumo_uf",
)


def _count_table_rows(
    lake: Lakehouse, table: str, started_at: datetime
) -> audit.Attempt:
    task_name = audit.finding_task_name(table)
    try:
        row_count = lake.table(table).read().count()
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        return audit.Attempt(
            task_name,
            audit.NOT_AVAILABLE,
            started_at,
            error_message=str(error) or repr(error),
        )
    return audit.Attempt(
        task_name,
        audit.SUCCESS,
        started_at,
        rows_read=row_count,
        rows_written=row_count,
    )


def record_table_volumes(
    lake: Lakehouse, tables: Sequence[str] = MONITORED_TABLES
) -> DataFrame:
    """Log each table's row count once per run and return the entries. Unreadable tables do not fail the run."""
    started_at = audit.now()
    batch_id = audit.entry_batch_id(lake, "table_volumes")
    entries = run_concurrently(
        lake.spark,
        *(partial(_count_table_rows, lake, table, started_at) for table in tables)
    )
    audit.record_attempts(lake, *entries, batch_id=batch_id)
    return lake.log(audit.AUDIT_LOG).read_batch(batch_id)
