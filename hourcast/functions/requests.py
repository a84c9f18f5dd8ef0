"""Scoring requests: validating ``{"instances": [...]}`` bodies against the input contract.

A body is parsed once into a VARIANT on the executors. Every instance must be
an object carrying all 22 inputs: ``hour``, ``day_of_week`` and ``month``
accept an integer, a number with zero fraction or text of digits; the other
numeric inputs accept a number or numeric text; the four flags accept only
``true`` or ``false``; ``null`` is never acceptable and unknown fields are
ignored. One bad instance rejects the whole request, with every problem
named in ``errors``. Parsing each field from the variant (rather than
``from_json`` with a schema) is what makes bad fields visible: a schema
would silently turn them into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.config import BOOL_FEATURES, FEATURES, INT_FEATURES

# Decimal text, with an exponent or without; written for a SQL literal.
_NUMBER_TEXT = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z'"
_NUMERIC_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def _field(name: str) -> str:
    return f"try_variant_get(inst, '$.{name}', 'variant')"


def _type(name: str) -> str:
    return f"schema_of_variant({_field(name)})"


def _is_number(name: str) -> str:
    t = _type(name)
    return f"({t} IN {_NUMERIC_TYPES} OR {t} LIKE 'DECIMAL%')"


def _field_ok(name: str) -> str:
    t = _type(name)
    if name in INT_FEATURES:
        num = f"try_variant_get(inst, '$.{name}', 'double')"
        text = f"try_variant_get(inst, '$.{name}', 'string')"
        return (
            f"(({_is_number(name)} AND {num} = floor({num}) AND {num} BETWEEN -2147483648 AND 2147483647)"
            f" OR ({t} = 'STRING' AND {text} RLIKE '^[0-9]+\\\\z' AND try_cast({text} AS INT) IS NOT NULL))"
        )
    if name in BOOL_FEATURES:
        return f"({t} = 'BOOLEAN')"
    text = f"try_variant_get(inst, '$.{name}', 'string')"
    return f"({_is_number(name)} OR ({t} = 'STRING' AND {text} RLIKE {_NUMBER_TEXT}))"


def instance_errors_sql(features=FEATURES) -> str:
    """SQL lambda body listing the problems of one instance ``inst`` at index ``i``."""
    checks = [
        f"CASE WHEN {_field(name)} IS NULL THEN concat('instances[', i, '].{name}: missing')"
        f" WHEN {_type(name)} = 'VOID' THEN concat('instances[', i, '].{name}: null')"
        f" WHEN NOT {_field_ok(name)} THEN concat('instances[', i, '].{name}: invalid value') END"
        for name in features
    ]
    not_object = "CASE WHEN schema_of_variant(inst) NOT LIKE 'OBJECT%' THEN concat('instances[', i, ']: not an object') END"
    return (
        f"CASE WHEN schema_of_variant(inst) NOT LIKE 'OBJECT%' THEN array({not_object})"
        f" ELSE filter(array({', '.join(checks)}), e -> e IS NOT NULL) END"
    )


def validate_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``parsed`` (VARIANT), ``instances`` (array of VARIANT), ``n_instances``, ``errors``, ``valid``."""
    parsed = F.try_parse_json(F.col(body_col))
    out = requests.withColumn("parsed", parsed).withColumn(
        "instances", F.expr("try_variant_get(parsed, '$.instances', 'array<variant>')")
    )
    per_instance = F.expr(f"flatten(transform(instances, (inst, i) -> {instance_errors_sql()}))")
    errors = (
        F.when(F.col("parsed").isNull(), F.array(F.lit("body: not valid JSON")))
        .when(F.col("instances").isNull(), F.array(F.lit("instances: missing or not a list")))
        .otherwise(per_instance)
    )
    return (
        out.withColumn("n_instances", F.size("instances").cast("int"))
        .withColumn("n_instances", F.when(F.col("instances").isNotNull(), F.col("n_instances")))
        .withColumn("errors", errors)
        .withColumn("valid", F.size("errors") == 0)
    )


def typed_instances(validated: DataFrame, keep=("request_id", "received_at", "model_name")) -> DataFrame:
    """One row per instance of each valid request, in request order (``pos``), inputs typed."""
    rows = validated.where(F.col("valid")).select(*keep, F.posexplode("instances").alias("pos", "inst"))

    def typed(name: str) -> Column:
        if name in INT_FEATURES:
            as_text = F.expr(f"try_variant_get(inst, '$.{name}', 'string')")
            as_num = F.expr(f"try_variant_get(inst, '$.{name}', 'double')")
            return F.coalesce(as_num, as_text.try_cast("double")).cast("int").alias(name)
        if name in BOOL_FEATURES:
            return F.expr(f"try_variant_get(inst, '$.{name}', 'boolean')").alias(name)
        as_num = F.expr(f"try_variant_get(inst, '$.{name}', 'double')")
        as_text = F.expr(f"try_variant_get(inst, '$.{name}', 'string')")
        return F.coalesce(as_num, as_text.try_cast("double")).alias(name)

    return rows.select(*keep, F.col("pos").cast("int").alias("pos"), *[typed(c) for c in FEATURES])
