"""Window specs partitioned by string ids."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import xxhash64


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark sorts on an eight-byte key prefix and compares full rows only on ties. Ids such as ``AC-00008537``
    usually share that prefix, so a leading hash avoids the ties without changing the grouping. The hash is
    skipped for orders, which arrive nearly sorted by id and compress well in that order.
    """
    if "order_id" in keys:
        return Window.partitionBy(*keys)
    return Window.partitionBy(xxhash64(*keys), *keys)
