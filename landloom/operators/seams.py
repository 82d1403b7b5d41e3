"""Check for discontinuities at the patch boundaries of an assembled image.

Patch counts detect missing patches but not misordered ones. Misordered patches produce class edges
along patch boundaries that do not appear in patch interiors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.operators.skew import skew_join


def compute_seam_contrast(pixels: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute each run's class mismatch rate for adjacent pixels across patch boundaries and patch midlines.

    An ``excess`` well above 0 indicates misplaced patches. Only the pixels along those lines are
    shuffled, with at most two per key.
    """

    def pixel_edge(axis: str, other_axis: str, step: int) -> Column:
        return F.struct(
            F.lit(axis).alias("axis"),
            (F.col(axis) + step).alias("line"),
            F.col(other_axis).alias("along"),
        )

    edges = F.array(
        *(
            pixel_edge(axis, other_axis, step)
            for axis, other_axis in ("xy", "yx")
            for step in (0, 1)
        )
    )
    offset = F.col("line") % F.col("patch_size")
    pairs = (
        skew_join(pixels, layouts.select("run_folder", "patch_size"), ["run_folder"])
        .select("run_folder", "patch_size", "prediction", F.inline(edges))
        .filter((offset == 0) | (offset == F.floor(F.col("patch_size") / 2)))
        .groupBy("run_folder", "axis", "line", "along", (offset == 0).alias("on_seam"))
        .agg(
            F.count("*").alias("n_pixels"),
            (F.min("prediction") != F.max("prediction")).cast("int").alias("differ"),
        )
        .filter(F.col("n_pixels") == 2)
    )
    on_seam = F.col("on_seam")
    run_stats = pairs.groupBy("run_folder").agg(
        F.count_if(on_seam).alias("n_seam_pairs"),
        F.avg(F.when(on_seam, F.col("differ"))).alias("seam_mismatch"),
        F.count_if(~on_seam).alias("n_inner_pairs"),
        F.avg(F.when(~on_seam, F.col("differ"))).alias("inner_mismatch"),
    )
    return run_stats.withColumn(
        "excess", F.col("seam_mismatch") - F.col("inner_mismatch")
    )
