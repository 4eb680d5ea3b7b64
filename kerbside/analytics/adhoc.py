"""Ad-hoc SQL on a lake."""

from kerbside.storage.lake import LAYERS, Lake
from kerbside.storage.run_log import read_run_log

# Layers whose table names are unambiguous without a layer prefix.
_UNPREFIXED_LAYERS = ("silver", "gold", "products", "reports")


def register_views(lake: Lake) -> list[str]:
    """Register the current version of every table as a temporary view and return the view names.

    Silver, Gold, product and report views use the table name. Other layers are prefixed, as in
    ``rejected_weather``, and the run log is ``run_log``. Call again to pick up newer versions.
    """
    views = {
        name if layer in _UNPREFIXED_LAYERS else f"{layer}_{name}": table.read()
        for layer in LAYERS
        for name, table in lake.tables(layer).items()
    }
    views["run_log"] = read_run_log(lake)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
