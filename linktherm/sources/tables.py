"""Input tables with declared schemas.

Each table is read from ``<folder>/<name>.parquet``. The file's own schema is
checked against the declared one first, so a missing or mistyped column fails
the job with a clear message instead of turning into NULLs downstream. Only
declared columns are selected, which lets Catalyst prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TELEMETRY = _schema(
    ("ts", T.TimestampType()),
    ("measurement", T.StringType()),
    ("agent_host", T.StringType()),
    ("field", T.StringType()),
    ("value", T.DoubleType()),
    ("received_at", T.TimestampType()),
)

LINKS = _schema(
    ("id", T.LongType()),
    ("technology", T.IntegerType()),
    ("ip_address_a", T.StringType()),
    ("ip_address_b", T.StringType()),
    ("site_a", T.LongType()),
    ("site_b", T.LongType()),
    ("azimuth_a", T.DoubleType()),
    ("azimuth_b", T.DoubleType()),
)

SITES = _schema(
    ("id", T.LongType()),
    ("x_coordinate", T.DoubleType()),
    ("y_coordinate", T.DoubleType()),
    ("name", T.StringType()),
)

STORED_POINTS = _schema(
    ("measurement", T.StringType()),
    ("cml_id", T.StringType()),
    ("side", T.StringType()),
    ("time", T.TimestampType()),
    ("temperature", T.DoubleType()),
)

BOUNDARIES = _schema(
    ("feature_id", T.LongType()),
    ("name", T.StringType()),
    (
        "geometry",
        T.StructType([
            T.StructField("type", T.StringType(), True),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ]),
    ),
)

DEM_TILES = _schema(
    ("row0", T.IntegerType()),
    ("col0", T.IntegerType()),
    ("width", T.IntegerType()),
    ("values", T.ArrayType(T.FloatType())),
)

RASTER_SPEC = _schema(
    ("crs", T.StringType()),
    ("a", T.DoubleType()),
    ("b", T.DoubleType()),
    ("c", T.DoubleType()),
    ("d", T.DoubleType()),
    ("e", T.DoubleType()),
    ("f", T.DoubleType()),
    ("width", T.IntegerType()),
    ("height", T.IntegerType()),
    ("nodata", T.DoubleType()),
)

PALETTE_STOPS = _schema(("position", T.DoubleType()), ("colour", T.StringType()))

FEATURE_SCALER = _schema(
    ("position", T.IntegerType()),
    ("feature", T.StringType()),
    ("offset", T.DoubleType()),
    ("scale", T.DoubleType()),
)

MODEL_WEIGHTS = _schema(("term", T.StringType()), ("weight", T.DoubleType()))

LSTM_WEIGHTS = _schema(
    ("name", T.StringType()),
    ("rows", T.IntegerType()),
    ("cols", T.IntegerType()),
    ("values", T.ArrayType(T.FloatType())),
)

SCHEMAS: dict[str, T.StructType] = {
    "telemetry": TELEMETRY,
    "links": LINKS,
    "sites": SITES,
    "stored_points": STORED_POINTS,
    "boundaries": BOUNDARIES,
    "dem_tiles": DEM_TILES,
    "raster_spec": RASTER_SPEC,
    "palette_stops": PALETTE_STOPS,
    "feature_scaler": FEATURE_SCALER,
    "model_weights": MODEL_WEIGHTS,
    "lstm_weights": LSTM_WEIGHTS,
}

# Columns a table cannot do without; the rest may be absent and read as NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "telemetry": ("ts", "measurement", "agent_host", "field", "value", "received_at"),
    "links": ("id", "technology", "ip_address_a", "ip_address_b", "site_a", "site_b", "azimuth_a", "azimuth_b"),
    "sites": ("id", "x_coordinate", "y_coordinate"),
    "stored_points": ("measurement", "cml_id", "side", "time", "temperature"),
    "boundaries": ("feature_id", "geometry"),
    "dem_tiles": ("row0", "col0", "width", "values"),
    "raster_spec": ("a", "b", "c", "d", "e", "f", "width", "height", "nodata"),
    "palette_stops": ("position", "colour"),
    "feature_scaler": ("position", "offset", "scale"),
    "model_weights": ("term", "weight"),
    "lstm_weights": ("name", "rows", "cols", "values"),
}


class SchemaError(ValueError):
    """A table lacks a required column or has it with the wrong type."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(wanted, (T.IntegerType, T.LongType)) and isinstance(found, ints):
        return True
    if isinstance(wanted, T.DoubleType) and isinstance(found, (T.FloatType, T.DoubleType) + ints):
        return True
    if isinstance(wanted, T.TimestampType) and isinstance(found, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, wanted.elementType)
    if isinstance(wanted, T.StructType) and isinstance(found, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and _compatible(got[f.name], f.dataType) for f in wanted.fields)
    return False


def check_schema(df: DataFrame, name: str, schema: T.StructType | None = None,
                 required: tuple[str, ...] | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema and return it cast to it.

    Raises :class:`SchemaError` naming every missing or mistyped column.
    Optional columns that are absent come back as typed NULL columns.
    """
    from pyspark.sql import functions as F

    schema = schema or SCHEMAS[name]
    required = required if required is not None else REQUIRED.get(name, tuple(schema.names))
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            if f.name in required:
                problems.append(f"missing column '{f.name}' ({f.dataType.simpleString()})")
        elif not _compatible(found[f.name], f.dataType):
            problems.append(
                f"column '{f.name}' is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"table '{name}': " + "; ".join(problems))
    cols = []
    for f in schema.fields:
        if f.name in found:
            c = F.col(f.name)
            cols.append(c if found[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def telemetry_source(raw: DataFrame, device_column: str) -> DataFrame:
    """Telemetry whose device tag is in ``device_column``, in the declared schema; fails if that column is missing."""
    if device_column not in raw.columns:
        raise SchemaError(f"table 'telemetry': the configured device column '{device_column}' is missing")
    if device_column != "agent_host":
        raw = raw.drop("agent_host").withColumnRenamed(device_column, "agent_host")
    return check_schema(raw, "telemetry")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, name)


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, device_column: str = "agent_host"):
        self.spark = spark
        self.folder = folder
        self.device_column = device_column
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if name == "telemetry":
                self._cache[name] = telemetry_source(self.spark.read.parquet(table_path(self.folder, name)), self.device_column)
            else:
                self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
