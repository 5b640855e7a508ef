"""Joint-state, orientation and point-cloud sample operators.

Each works row by row on the sample records (projections and explodes),
so the samples are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverlake.functions.records import flatten_columns, joint_entries, nan_to_null

SAMPLE_KEY = ("run_id", "log", "seq")


def joint_state_map(joints: DataFrame) -> DataFrame:
    """One row per sample and joint: names paired with element records up
    to the shorter list, the last pairing of a repeated name winning."""
    return (joints.select(*SAMPLE_KEY, F.explode(joint_entries()).alias("e"))
            .select(*SAMPLE_KEY, F.col("e.name").alias("joint"),
                    "e.element.position", "e.element.speed", "e.element.effort"))


def joint_record_map(joints: DataFrame):
    """Per sample, the JSON-ready map joint -> record with NaN as null."""
    elem_type = joints.schema["elements"].dataType.elementType
    entries = F.transform(joint_entries(), lambda p: F.struct(
        p["name"].alias("key"), nan_to_null(p["element"], elem_type).alias("value")))
    # A joint without a name has no place in the object.
    return F.map_from_entries(F.filter(entries, lambda e: e["key"].isNotNull()))


def nan_to_null_records(joints: DataFrame) -> DataFrame:
    """One row per sample and element index, NaN fields of the element
    record replaced by null (lists of values are not entered)."""
    elem_type = joints.schema["elements"].dataType.elementType
    exploded = joints.select(*SAMPLE_KEY, F.posexplode("elements").alias("i", "e"))
    fixed = exploded.select(*SAMPLE_KEY, F.col("i").cast("int").alias("i"),
                            nan_to_null(F.col("e"), elem_type).alias("e"))
    return fixed.select(*SAMPLE_KEY, "i", "e.position", "e.speed", "e.effort")


def orientation_nan_to_null(orientations: DataFrame) -> DataFrame:
    """Orientation samples with NaN replaced by null everywhere, including
    list elements; infinities stay, list lengths are unchanged."""
    schema = orientations.schema
    return orientations.select(
        *SAMPLE_KEY, "time",
        nan_to_null(F.col("orientation"), schema["orientation"].dataType, True).alias("orientation"),
        nan_to_null(F.col("position"), schema["position"].dataType, True).alias("position"))


def nan_to_null_deep(orientations: DataFrame) -> DataFrame:
    fixed = orientation_nan_to_null(orientations)
    return fixed.select(*SAMPLE_KEY, F.col("orientation.re").alias("re"),
                        F.col("orientation.im").alias("im"),
                        F.col("position.data").alias("position"))


def flatten_samples(orientations: DataFrame) -> DataFrame:
    """One column per field; the listed arrays split by index."""
    cols = flatten_columns(
        orientations.drop("time").schema,
        split={"orientation_im": 3, "position_data": 3},
        keep=SAMPLE_KEY)
    return orientations.select(*cols, F.col("time.microseconds").alias("t_us")).select(
        *SAMPLE_KEY, "t_us", "orientation_re", "orientation_im_0", "orientation_im_1",
        "orientation_im_2", "position_data_0", "position_data_1", "position_data_2")


def cloud_points(clouds: DataFrame) -> DataFrame:
    """One row per point with x, y, z rounded to float32; further elements
    dropped, empty clouds give no rows."""
    pts = clouds.select(*SAMPLE_KEY, F.posexplode("points").alias("p", "pt"))
    return pts.select(*SAMPLE_KEY, F.col("p").cast("int").alias("p"),
                      *[F.get(F.col("pt.data"), i).cast("float").alias(a)
                        for i, a in enumerate(("x", "y", "z"))])


def drop_empty_clouds(clouds: DataFrame) -> DataFrame:
    """Every cloud with ``kept`` (it has points) and its point count."""
    n = F.coalesce(F.size("points"), F.lit(0))
    return clouds.select(*SAMPLE_KEY, (n > 0).alias("kept"), n.cast("int").alias("n_points"))
