"""Large constants for Spark expressions."""

from hashlib import sha256
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from careledger.llm.texts import list_array

_DECLARED_BY_SESSION: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_DECLARATION_LOCK = Lock()


def array_literal(spark: SparkSession, elements: pa.Array, element_type: str) -> Column:
    """Return a constant array of ``elements`` cast to ``element_type``, valid only within this session.

    Spark prints an ordinary literal in full in every query plan string, and retains those strings. A session variable
    is also constant-folded into a literal, but stays in a compact binary form that is never printed. The variable name
    is a content hash, so each constant is stored once per session no matter how many jobs use it.
    """
    batch = pa.record_batch({"value": list_array([len(elements)], elements)})
    array_type = f"array<{element_type}>"
    variable_name = f"constant_{sha256(array_type.encode() + batch.serialize().to_pybytes()).hexdigest()[:32]}"
    with _DECLARATION_LOCK:
        if variable_name not in _DECLARED_BY_SESSION.setdefault(spark, set()):
            value_df = spark.createDataFrame(pa.table(batch))
            spark.sql(f"DECLARE OR REPLACE VARIABLE {variable_name} {array_type}")
            spark.sql(
                f"SET VARIABLE {variable_name} = (SELECT CAST(value AS {array_type}) FROM {{given}})",
                given=value_df,
            )
            _DECLARED_BY_SESSION[spark].add(variable_name)
    return F.col(variable_name)
