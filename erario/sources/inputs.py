"""Schemas and readers for the raw input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

# Revenue file schema, in source column order.
REVENUE_FIELDS: Schema = {
    "ano_doc": "int",
    "mes_doc": "int",
    "nivel_gobierno": "string",
    "nivel_gobierno_nombre": "string",
    "sector": "string",
    "pliego": "string",
    "sec_ejec": "bigint",
    "ejecutora": "string",
    "ejecutora_nombre": "string",
    "departamento_ejecutora": "string",
    "departamento_ejecutora_nombre": "string",
    "provincia_ejecutora": "string",
    "provincia_ejecutora_nombre": "string",
    "distrito_ejecutora": "string",
    "distrito_ejecutora_nombre": "string",
    "fuente_financiamiento": "string",
    "fuente_financiamiento_nombre": "string",
    "rubro": "string",
    "rubro_nombre": "string",
    "tipo_recurso": "string",
    "generica": "string",
    "generica_nombre": "string",
    "subgenerica": "string",
    "subgenerica_nombre": "string",
    "subgenerica_det": "string",
    "especifica": "string",
    "especifica_det": "string",
    "monto_pia": "double",
    "monto_pim": "double",
    "monto_recaudado": "double",
}

# Revenue codes at a finer grain than the business key. Later downloads omit them.
DETAIL_CODE_COLUMNS = (
    "sector",
    "pliego",
    "tipo_recurso",
    "subgenerica_det",
    "especifica",
    "especifica_det",
)

# Schema of the flat property tax survey file, in source column order.
SURVEY_FIELDS: Schema = {
    "sec_ejec": "bigint",
    "ano_aplicacion": "int",
    "periodo": "bigint",
    "formulario_id": "bigint",
    "ano_estadistica": "int",
    "ano_estadistica_desc": "int",
    "mes_estadistica": "int",
    "estado_registro": "string",
    "estado": "string",
    "clasificacion": "string",
    "usuario_creacion_fecha": "string",
    "usuario_fecha_envio": "string",
    "correo": "string",
    "ind_resol_alcal_adjunto": "string",
    "fecha_resol_alcal_adjunto": "string",
    "sec_ejec_1": "bigint",
    "formulario_id_1": "bigint",
    "pregunta_id": "bigint",
    "respuesta_id": "bigint",
    "respuesta_texto": "string",
    "respuesta_decimal": "double",
    "respuesta_entero": "double",
    "respuesta_fecha": "string",
    "estado_registro_1": "string",
}

# The columns that identify a municipality. The registry's indicators vary and are not declared.
REGISTRY_FIELDS: Schema = {
    "anio": "int",
    "idmunici": "string",
    "ccdd": "int",
    "ccpp": "int",
    "ccdi": "int",
    "ubigeo": "string",
    "departamento": "string",
    "provincia": "string",
    "distrito": "string",
    "tipomuni": "int",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "revenue_lines": {"row_no": "bigint", **REVENUE_FIELDS, "archivo_origen": "string"},
    "revenue_reissues": {
        "reissue_no": "bigint",
        "fecha_descarga": "timestamp_ntz",
        **{
            name: dtype
            for name, dtype in REVENUE_FIELDS.items()
            if name not in DETAIL_CODE_COLUMNS
        },
        "archivo_origen": "string",
    },
    "survey_answers": {"row_no": "bigint", **SURVEY_FIELDS},
    "municipal_registry": {"row_no": "bigint", **REGISTRY_FIELDS},
    "resource_catalog": {
        "resource_id": "bigint",
        "nombre_fuente": "string",
        "nombre_recurso": "string",
        "categoria": "string",
        "tipo_recurso": "string",
        "formato": "string",
        "anio": "int",
        "url": "string",
        "archivo_salida": "string",
    },
    "source_downloads": {
        "download_id": "bigint",
        "resource_id": "bigint",
        "fecha_descarga": "timestamp_ntz",
        "codigo_http": "int",
        "mensaje": "string",
        "contenido": "binary",
    },
    "survey_downloads": {
        "download_id": "bigint",
        "resource_id": "bigint",
        "tabla": "string",
        "fecha_descarga": "timestamp_ntz",
        "contenido": "binary",
    },
}


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def check_schema(df: DataFrame, expected_schema: Schema, table: str) -> DataFrame:
    """Validate that `df` has the expected columns and types, and return it. Allows extra columns."""
    actual_schema = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} should be {dtype} but is {actual_schema.get(name, 'absent')}"
        for name, dtype in expected_schema.items()
        if actual_schema.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df


def read_input_unvalidated(
    spark: SparkSession, input_dir: str, table: str
) -> DataFrame:
    """Read `<input_dir>/<table>.parquet`, a file or directory, without schema validation."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table, failing fast on schema drift."""
    return check_schema(
        read_input_unvalidated(spark, input_dir, table), INPUT_SCHEMAS[table], table
    )


def stream_input(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream, using its declared schema."""
    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in INPUT_SCHEMAS[table].items()
    )
    reader = spark.readStream.schema(schema_ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. Use a glob so that single-file tables also work.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")
