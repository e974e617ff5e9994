"""Operations on columns of mixed sparse and dense vectors.

A column holds either Spark ML vectors or plain structs with the same four fields. A sparse vector
(``kind`` 0) has size ``dim``, with ``weights`` at the ascending ``indices`` and 0 elsewhere. A dense
vector (``kind`` 1) stores every element in ``weights``. A vector is invalid if any data required
by its kind is missing or malformed.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, unwrap_udt, when
from pyspark.sql.types import StructType

from tabsmith.functions import sql

# Sparse vectors up to this size are cheaper to train on when converted to dense.
MAX_EXPANDED_DIM = 256

_VECTOR_FIELDS = ("_kind", "_dim", "_indices", "_weights")

# sort_array puts nulls first, so the next two predicates reject arrays with a null element.
_HAS_NO_NULL_WEIGHTS = "size(_weights) = 0 OR get(sort_array(_weights), 0) IS NOT NULL"
_HAS_VALID_INDICES = """size(_indices) = 0 OR _indices = sort_array(array_distinct(_indices))
    AND get(_indices, 0) >= 0 AND array_max(_indices) < _dim"""
_IS_VALID_SPARSE = f"_kind = 0 AND _dim >= 0 AND size(_indices) = size(_weights) AND ({_HAS_VALID_INDICES})"
_IS_VALID_VECTOR = f"({_HAS_NO_NULL_WEIGHTS}) AND (_kind = 1 OR {_IS_VALID_SPARSE})"
_MAX_ABS_WEIGHT = "greatest(0D, array_max(_weights), -array_min(_weights))"
_IS_FINITE_VECTOR = f"{_IS_VALID_VECTOR} AND {_MAX_ABS_WEIGHT} < double('inf')"
# To densify, prefix each stored weight with zeros for the gap before it, then zero-pad the end.
_DENSE_ARRAY_SQL = """IF(_kind = 1, _weights, concat(
    flatten(transform(_indices, (slot, i) -> array_append(
        array_repeat(0D, IF(i = 0, slot, slot - _indices[i - 1] - 1)), _weights[i]))),
    array_repeat(0D, _dim - coalesce(array_max(_indices) + 1, 0))))"""


def unpack_vector(
    df: DataFrame, vector_col: str, output_col: str, dtype: str = "float"
) -> DataFrame:
    """Add the vector as a dense 'float' or 'double' array; null for a null or invalid vector."""
    dense_array = expr(f"IF({_IS_VALID_VECTOR}, {_DENSE_ARRAY_SQL}, NULL)").cast(
        f"array<{dtype}>"
    )
    return (
        _with_vector_fields(df, vector_col)
        .withColumn(output_col, dense_array)
        .drop(*_VECTOR_FIELDS)
    )


def with_ml_features(df: DataFrame, vector_col: str) -> DataFrame:
    """Filter to rows with a valid, finite vector, and add it as a Spark ML ``features`` column.

    High-dimensional sparse vectors stay sparse. Parsing JSON is the only built-in way to construct
    a sparse vector.
    """
    struct_expr = (
        "named_struct('type', 0, 'size', _dim, 'indices', _indices, 'values', _weights)"
    )
    vector_json = expr(f"to_json(named_struct('vector', {struct_expr}))")
    sparse_vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    is_large_sparse = expr(f"_kind = 0 AND _dim > {MAX_EXPANDED_DIM}")
    features = when(is_large_sparse, sparse_vector).otherwise(
        array_to_vector(expr(_DENSE_ARRAY_SQL))
    )
    return (
        _with_vector_fields(df, vector_col)
        .filter(_IS_FINITE_VECTOR)
        .withColumn("features", features)
        .drop(*_VECTOR_FIELDS)
    )


def compute_vector_means(
    df: DataFrame, vector_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the element-wise mean of each group's valid, finite vectors.

    Returns ``by, slot, n_vectors, n_nonzero, mean``. Only stored weights are processed, so the cost
    does not grow with the implicit zeros of sparse vectors.
    """
    group_cols = sql.names(by)
    # A leading sentinel entry counts the vector itself; its negative index encodes the vector size.
    index_expr = """CASE WHEN i = 0 THEN -1 - IF(_kind = 1, size(_weights), _dim)
                   WHEN _kind = 1 THEN i - 1 ELSE _indices[i - 1] END"""
    return (
        _with_vector_fields(df, vector_col)
        .filter(_IS_FINITE_VECTOR)
        .selectExpr(
            *group_cols,
            *_VECTOR_FIELDS,
            "posexplode(concat(array(0D), _weights)) AS (i, weight)",
        )
        .groupBy(*group_cols, *sql.aliased_columns(_entry=index_expr))
        .agg(
            *sql.aliased_columns(
                _n="count(*)", _nonzero="count_if(weight != 0)", _total="sum(weight)"
            )
        )
        .filter("_entry != -1")
        .selectExpr(
            "*",
            "explode(IF(_entry < 0, sequence(0, -2 - _entry), array(_entry))) AS slot",
        )
        .groupBy(*group_cols, "slot")
        .agg(
            *sql.aliased_columns(
                n_vectors="sum(IF(_entry < 0, _n, 0))",
                n_nonzero="sum(_nonzero)",
                mean="sum(_total) / sum(IF(_entry < 0, _n, 0))",
            )
        )
    )


def _with_vector_fields(df: DataFrame, vector_col: str) -> DataFrame:
    """Add the vector's four fields as columns."""
    vector, data_type = col(sql.name(vector_col)), df.schema[vector_col].dataType
    if isinstance(data_type, VectorUDT):
        vector, data_type = unwrap_udt(vector), data_type.sqlType()
    fields = zip(_VECTOR_FIELDS, data_type.names, strict=True)
    return df.withColumns({alias: vector[field] for alias, field in fields})
