"""Schema contracts for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(
    *base_schemas: StructType, **columns: DataType | tuple[DataType, str]
) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`, each a type or a (type, comment) tuple."""
    fields = [field for schema in base_schemas for field in schema]
    for name, column_spec in columns.items():
        data_type, comment = (
            column_spec if isinstance(column_spec, tuple) else (column_spec, None)
        )
        fields.append(
            StructField(
                name, data_type, metadata={"comment": comment} if comment else None
            )
        )
    return StructType(fields)


ASSESSMENTS = "avaliacao_alfabetizacao"
EVENTS = "eventos_streaming"

EVENT_SCHEMA = build_schema(
    event_id=TEXT,
    event_time=TIMESTAMP,
    schema_version=TEXT,
    ano=INT,
    sigla_uf=TEXT,
    id_municipio=TEXT,
    rede=INT,
    taxa_alfabetizacao=DOUBLE,
    source=TEXT,
)
ASSESSMENT_SCHEMA = build_schema(
    ano=INT,
    sigla_uf=TEXT,
    id_municipio=TEXT,
    rede=INT,
    media_portugues=DOUBLE,
    taxa_alfabetizacao=DOUBLE,
)
DIMENSION_SCHEMAS = {
    "uf": build_schema(sigla_uf=TEXT, nome=TEXT, regiao=TEXT),
    "municipio": build_schema(
        id_municipio=TEXT,
        sigla_uf=TEXT,
        nome=TEXT,
        populacao=BIGINT,
        renda_per_capita=DOUBLE,
        pct_rural=DOUBLE,
    ),
    "meta_brasil": build_schema(ano=BIGINT, meta=DOUBLE),
    "meta_uf": build_schema(ano=BIGINT, sigla_uf=TEXT, meta=DOUBLE),
    "meta_municipio": build_schema(
        ano=BIGINT, sigla_uf=TEXT, id_municipio=TEXT, meta=DOUBLE
    ),
}
DIMENSION_KEYS = {
    "uf": ["sigla_uf"],
    "municipio": ["id_municipio"],
    "meta_brasil": ["ano"],
    "meta_uf": ["ano", "sigla_uf"],
    "meta_municipio": ["ano", "id_municipio"],
}
CSV_DATASET_SCHEMAS = {ASSESSMENTS: ASSESSMENT_SCHEMA, **DIMENSION_SCHEMAS}

LINEAGE_SCHEMA = build_schema(_source_file=TEXT, _ingestion_timestamp=TIMESTAMP)
TECHNICAL_METADATA_SCHEMA = build_schema(
    LINEAGE_SCHEMA,
    _source_system=TEXT,
    _pipeline_run_id=TEXT,
    _schema_version=TEXT,
    _payload_hash=TEXT,
)

RUN_METRIC_SCHEMA = build_schema(
    run_id=(TEXT, "Run that the attempt belongs to"),
    task_name=(TEXT, "Task; after a colon, the table, file or batch it worked on"),
    status=(TEXT, "SUCCESS, FAILED, RUNNING or NOT_AVAILABLE"),
    started_at=(TIMESTAMP, "Start of the attempt"),
    finished_at=(TIMESTAMP, "End of the attempt"),
    rows_read=(BIGINT, "Rows taken in"),
    rows_written=(BIGINT, "Rows stored"),
    rows_rejected=(BIGINT, "Rows set aside"),
    max_event_time=(TIMESTAMP, "Newest event loaded"),
    schema_version=(TEXT, "Version of the data contract"),
    error_message=(TEXT, "What went wrong"),
)
QUARANTINE_RECORD_SCHEMA = build_schema(
    run_id=(TEXT, "Run that rejected the record"),
    task_name=(TEXT, "Task that rejected the record"),
    rejection_reason=(TEXT, "First rule that the record breaks"),
    payload=(TEXT, "The record as it was received"),
    ingestion_timestamp=(TIMESTAMP, "When the record was received"),
)

INPUT_TABLE_SCHEMAS = {
    ASSESSMENTS: build_schema(ASSESSMENT_SCHEMA, LINEAGE_SCHEMA),
    EVENTS: build_schema(EVENT_SCHEMA, LINEAGE_SCHEMA),
    **DIMENSION_SCHEMAS,
    "censo_escolar": build_schema(
        id_escola=BIGINT,
        ano=INT,
        id_municipio=TEXT,
        rede=INT,
        matriculas=INT,
        docentes=INT,
        tem_biblioteca=BOOLEAN,
        tem_internet=BOOLEAN,
    ),
    "raw_files": build_schema(
        file_id=BIGINT,
        file_name=TEXT,
        dataset=TEXT,
        delivered_at=TIMESTAMP,
        rate_unit=TEXT,
        declared_rows=BIGINT,
        content=TEXT,
    ),
    "streaming_landing": build_schema(
        message_id=BIGINT, file_name=TEXT, arrived_at=TIMESTAMP, payload=TEXT
    ),
    "run_metrics": RUN_METRIC_SCHEMA,
    "quarantine_records": build_schema(QUARANTINE_RECORD_SCHEMA, correction=TEXT),
    "quarantine_corrections": build_schema(
        correction_id=BIGINT,
        task_name=TEXT,
        payload=TEXT,
        rate_unit=TEXT,
        correction=TEXT,
        submitted_at=TIMESTAMP,
    ),
    "experiment_studies": build_schema(
        study_id=BIGINT, name=TEXT, objective=TEXT, maximize=BOOLEAN
    ),
    "experiment_runs": build_schema(
        experiment_run_id=BIGINT,
        study_id=BIGINT,
        model=TEXT,
        is_baseline=BOOLEAN,
        data_version=TEXT,
        status=TEXT,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        features=ArrayType(TEXT),
        params=ArrayType(build_schema(name=TEXT, value=TEXT)),
        metrics=ArrayType(build_schema(name=TEXT, value=DOUBLE)),
    ),
}


def get_csv_schema(dataset: str) -> StructType:
    """Return the schema of an input table's CSV files, which excludes the lineage columns."""
    return StructType(
        [
            field
            for field in INPUT_TABLE_SCHEMAS[dataset]
            if field.name not in LINEAGE_SCHEMA.names
        ]
    )
