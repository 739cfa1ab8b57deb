"""Declared schemas of the raw portfolio tables and a checked reader.

Dirty fields arrive as text and are typed by the cleaning jobs; the reader only
checks that every declared column is present and casts to the declared type, so a
file that lost a column fails at once instead of producing silent nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, L, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "polizas": _schema(
        ("id_poliza", S), ("num_poliza", S), ("ramo", S), ("plan", S), ("status_poliza", S),
        ("motivo_baja", S), ("nombre", S), ("apellido_paterno", S), ("apellido_materno", S), ("rfc", S),
        ("fecha_nacimiento", S), ("edad", I), ("sexo", S), ("estado_civil", S), ("ocupacion", S),
        ("fecha_emision", S), ("fecha_inicio_vigencia", S), ("fecha_fin_vigencia", S),
        ("num_renovaciones", I), ("suma_asegurada", D), ("deducible", D), ("prima_neta", D),
        ("prima_total", D), ("forma_pago", S), ("agente_id", S), ("canal_venta", S), ("estado", S),
        ("municipio", S), ("codigo_postal", S), ("marca_vehiculo", S), ("modelo_vehiculo", I),
        ("tipo_vehiculo", S)),
    "siniestros": _schema(
        ("id_siniestro", S), ("id_poliza", S), ("ramo", S), ("tipo_siniestro", S), ("subtipo", S),
        ("descripcion_diagnostico", S), ("hospital_id", S), ("status_siniestro", S), ("motivo_rechazo", S),
        ("id_ajustador", S), ("moneda", S), ("fecha_ocurrencia", S), ("fecha_reporte", S),
        ("fecha_cierre", S), ("fecha_apertura", S), ("fecha_ultimo_movimiento", S), ("dias_reporte", I),
        ("dias_resolucion", I), ("monto_reclamado", D), ("monto_deducible_aplic", D),
        ("monto_coaseguro", D), ("monto_pagado", D), ("monto_reservado", D)),
    "avisos_siniestro": _schema(("id_siniestro", S), ("hora_ocurrencia", S), ("medio", S)),
    "beneficiarios": _schema(
        ("id_beneficiario", S), ("id_poliza", S), ("nombre", S), ("apellido_paterno", S),
        ("parentesco", S), ("porcentaje", D), ("activo", B)),
    "coberturas_poliza": _schema(
        ("id_poliza", S), ("plan", S),
        ("coberturas", T.ArrayType(T.StructType([T.StructField("tipo", S), T.StructField("suma", L)])))),
    "reaseguro": _schema(
        ("timestamp", T.TimestampNTZType()), ("origen", S),
        ("polizas_reaseguradas", T.ArrayType(T.StructType([
            T.StructField("id_poliza", S), T.StructField("ramo", S),
            T.StructField("reasegurador", T.StructType([
                T.StructField("nombre", S), T.StructField("participacion", D), T.StructField("prima", D)])),
            T.StructField("limites", T.StructType([
                T.StructField("maximo", L), T.StructField("retencion", L)]))])))),
    "expedientes_medicos": _schema(
        ("id_expediente", L), ("edad", I), ("sexo", S), ("imc", D), ("hijos", I), ("fumador", S),
        ("region", S), ("gasto", D)),
    "solicitudes": _schema(
        ("id_solicitud", S), ("fecha_solicitud", S), ("ramo", S), ("edad", S), ("imc", S),
        ("suma_asegurada", S), ("prima", S), ("dias_exposicion", S), ("siniestros_previos", S),
        ("padecimientos_previos", S)),
    "ramos": _schema(
        ("ramo_id", S), ("ramo", S), ("nombre_largo", S), ("tasa_base", D), ("deducible_base", D),
        ("coaseguro_pct", D), ("tope_coaseguro", D), ("requiere_medico", B), ("reasegurado", B),
        ("activo", B)),
    "agentes": _schema(
        ("agente_id", S), ("nombre", S), ("tipo", S), ("region", S), ("clave_amis", S),
        ("fecha_alta", T.DateType()), ("activo", B), ("comision_pct", D), ("cartera_polizas", I),
        ("meta_anual", L)),
    "hospitales": _schema(
        ("hospital_id", S), ("nombre", S), ("tipo", S), ("estado", S), ("nivel", S), ("convenio", B),
        ("descuento_pct", D), ("telefono", S), ("activo", B)),
    "coberturas": _schema(
        ("cobertura_id", S), ("nombre", S), ("ramo", S), ("suma_minima", L), ("suma_maxima", L),
        ("obligatoria", B)),
}


class MissingColumnError(ValueError):
    """A declared column is absent from the file."""


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns with their declared types; fail on a missing one."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, table))
    return conform(df, SCHEMAS[table], table)
