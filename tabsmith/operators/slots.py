"""Map feature vector slots to readable names, regardless of which pipeline stages built them."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import StructField

from tabsmith.functions import sql
from tabsmith.operators.encoding import SLOTS_SCHEMA, Predictors
from tabsmith.operators.skew import lookup_join
from tabsmith.sources.storage import create_small_dataframe


def named_features(
    df: DataFrame, slots_df: DataFrame, keep: Sequence[str], column: str = "features"
) -> DataFrame:
    """Explode each vector into one ``keep, slot, feature, value`` row per slot, including zeros."""
    vector = col(sql.name(column))
    values = posexplode(when(vector.isNotNull(), vector_to_array(vector)))
    exploded_df = df.select(*sql.names(keep), values.alias("slot", "value"))
    return lookup_join(exploded_df, slots_df, ["slot"]).select(
        *sql.names(keep), "slot", "feature", "value"
    )


def recover_slots(
    df: DataFrame, predictors: Predictors, column: str = "features"
) -> DataFrame:
    """Recover a vector column's ``slot, feature`` mapping from any pipeline's output schema.

    Spark names a slot ``<column>_<level>`` if it comes from a dummy-encoded vector, and
    ``<column>_<position>`` after a scaler. Dummy slots are renamed to ``predictor=level``, and
    scaled slots inherit the name of the scaler's input slot. Each column is matched to the predictor
    whose name it contains; unmatched dummy vectors are assigned the remaining categorical predictors
    in order. Slots that cannot be traced keep Spark's name.
    """
    names_by_column: dict[str, list[str]] = {}
    name_mapping: dict[str, str] = {}
    unmatched_predictors = list(predictors.categorical)
    for field in df.schema:
        if not isinstance(field.dataType, VectorUDT):
            continue
        size, names, has_dummies = _read_vector_metadata(field)
        if has_dummies and not name_mapping.keys() & set(names):
            source = _match_predictor(field.name, unmatched_predictors)
            source = (
                source
                if source in unmatched_predictors or not unmatched_predictors
                else unmatched_predictors[0]
            )
            unmatched_predictors = [
                name for name in unmatched_predictors if name != source
            ]
            feature_names = [
                f"{source}={name.removeprefix(f'{source}=')}" for name in names
            ]
        elif names:
            feature_names = [
                name_mapping.get(name) or _match_predictor(name, predictors.names)
                for name in names
            ]
        else:
            feature_names = _infer_slot_names(
                size, list(names_by_column.values()), predictors
            )
        names_by_column[field.name] = feature_names
        suffix_name_pairs = zip(names or range(size), feature_names)
        name_mapping |= {
            f"{field.name}_{suffix}": name for suffix, name in suffix_name_pairs
        }
    if not names_by_column.get(column):
        raise ValueError(
            f"the slots of {column!r} carry no names, and none can be traced"
        )
    return create_small_dataframe(
        df.sparkSession, enumerate(names_by_column[column]), SLOTS_SCHEMA
    )


def _read_vector_metadata(field: StructField) -> tuple[int, list[str], bool]:
    """Return a vector's size, its slot names if all are named, and whether all are named and binary."""
    ml_attr = field.metadata.get("ml_attr", {})
    size = ml_attr.get("num_attrs", 0)
    attrs_by_type = ml_attr.get("attrs", {})
    slots = (slot for attrs in attrs_by_type.values() for slot in attrs)
    names_by_index = {slot["idx"]: slot["name"] for slot in slots if "name" in slot}
    names = (
        [names_by_index[index] for index in range(size)]
        if len(names_by_index) == size
        else []
    )
    return size, names, bool(names) and set(attrs_by_type) == {"binary"}


def _match_predictor(name: str, predictors: Sequence[str]) -> str:
    """Return the longest predictor found in ``name`` on underscore boundaries, or else ``name``."""
    matches = [predictor for predictor in predictors if f"_{predictor}_" in f"_{name}_"]
    return name if "=" in name else max(matches, key=len, default=name)


def _infer_slot_names(
    size: int, upstream_names: Sequence[list[str]], predictors: Predictors
) -> list[str]:
    """Infer slot names from the latest same-size vector with a numerical or binary predictor."""
    non_categorical = {*predictors.numerical, *predictors.binary}
    candidates = [*reversed(upstream_names), list(predictors.numerical)]
    same_size_candidates = [names for names in candidates if len(names) == size]
    return next(
        (names for names in same_size_candidates if non_categorical & set(names)), []
    )
