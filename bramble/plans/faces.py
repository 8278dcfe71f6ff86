"""Face-image jobs: validated pixel vectors, the people with enough images, and the
eigenface study (PCA fit, projection, reconstruction and the tables behind the
image panels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators.encoders import checked_broadcast
from bramble.operators.materialize import Outputs
from bramble.operators.pca import PcaModel, fit_pca, project, reconstruct, rmse
from bramble.sources.tables import read_table

HEIGHT, WIDTH = 62, 47
PIXELS = HEIGHT * WIDTH
MIN_IMAGES = 60
COMPONENTS = 150


def image_rejection(pixels) -> F.Column:
    """Why an image cannot be used, or null."""
    bad_value = F.exists(pixels, lambda v: v.isNull() | F.isnan(v))
    return (F.when(pixels.isNull(), F.lit("missing pixels"))
            .when(F.size(pixels) != PIXELS, F.lit(f"not {PIXELS} pixels"))
            .when(bad_value, F.lit("null or NaN pixel")))


def checked_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image once (re-deliveries are identical copies), with a rejection ``reason``."""
    faces = read_table(spark, data_dir, "faces").dropDuplicates(["image_id"])
    return faces.withColumn("reason", image_rejection(F.col("pixels")))


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """(image_id, person, pixels as doubles) for every well-formed image."""
    return (checked_images(spark, data_dir).where(F.col("reason").isNull())
            .select("image_id", "person", F.col("pixels").cast("array<double>").alias("pixels")))


def image_vector_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load face images as fixed-length pixel vectors; malformed images go to a quarantine table."""
    out = Outputs(spark, "image_vector_scan")
    checked = out.write(checked_images(spark, data_dir), "checked")
    out.write(checked.where(F.col("reason").isNotNull()).select("image_id", "person", "reason"), "quarantine")
    images = checked.where(F.col("reason").isNull()).select(
        "image_id", "person", F.col("pixels").cast("array<double>").alias("pixels"))
    return out.write(images, "images")


def kept_images_of(images: DataFrame, min_count: int = MIN_IMAGES) -> DataFrame:
    """Images of people with at least ``min_count`` valid images (names compared exactly).

    The per-person counts are small (one row per person) and are broadcast after
    a size check, so a person holding most images causes no skewed join.
    """
    people = images.groupBy("person").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).select("person")
    return images.join(checked_broadcast(people), "person", "left_semi")


def min_group_size_filter(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES) -> DataFrame:
    """Valid face images of people with at least ``min_count`` valid images."""
    return kept_images_of(valid_images(spark, data_dir), min_count).select("image_id", "person")


MIN_GROUP_SIZE_FILTER_SQL = f"""WITH f AS (SELECT DISTINCT ON (image_id) * FROM faces),
v AS (
  SELECT image_id, person FROM f
  WHERE pixels IS NOT NULL AND len(pixels) = {PIXELS}
    AND len(list_filter(pixels, lambda x: x IS NULL OR isnan(x))) = 0
)
SELECT image_id, person FROM v WHERE person IN (SELECT person FROM v GROUP BY person HAVING count(*) >= 60)"""


def _fit(spark: SparkSession, data_dir: str, min_count: int, max_components: int):
    kept = kept_images_of(valid_images(spark, data_dir), min_count)
    return kept, fit_pca(kept, "pixels", max_components)


def pca_table(spark: SparkSession, model: PcaModel | None) -> DataFrame:
    """(component, variance, ratio, loadings): row 0 is the mean image, rows 1..k the components."""
    schema = "component int, variance double, ratio double, loadings array<double>"
    if model is None:
        return spark.createDataFrame([], schema)
    rows = [(0, None, None, model.mean.tolist())]
    rows += [(j + 1, float(v), float(r), c.tolist())
             for j, (v, r, c) in enumerate(zip(model.variances, model.ratios, model.components))]
    return spark.createDataFrame(rows, schema)


def pca_fit(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
            max_components: int = COMPONENTS) -> DataFrame:
    """Mean face, principal components and explained variance of the kept face images."""
    _, model = _fit(spark, data_dir, min_count, max_components)
    return pca_table(spark, model)


def _scores(kept: DataFrame, model: PcaModel | None, spark) -> DataFrame:
    if model is None:
        return kept.select("image_id", "person", "pixels", F.lit(None).cast("array<double>").alias("scores"))
    return kept.select("image_id", "person", "pixels", project(model, F.col("pixels"), spark).alias("scores"))


def pca_transform(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
                  max_components: int = COMPONENTS) -> DataFrame:
    """Principal-component scores of each kept face image."""
    kept, model = _fit(spark, data_dir, min_count, max_components)
    return _scores(kept, model, spark).select("image_id", "scores")


def _reconstructions(kept: DataFrame, model: PcaModel | None, spark) -> DataFrame:
    scored = _scores(kept, model, spark)
    if model is None:
        return scored.select("*", F.lit(None).cast("array<double>").alias("rebuilt"))
    return scored.select("*", reconstruct(model, F.col("scores"), spark).alias("rebuilt"))


def pca_reconstruct(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
                    max_components: int = COMPONENTS) -> DataFrame:
    """Each kept image rebuilt from its scores, with the root mean square difference from the input."""
    kept, model = _fit(spark, data_dir, min_count, max_components)
    rebuilt = _reconstructions(kept, model, spark)
    return rebuilt.select("image_id", F.col("rebuilt").alias("pixels"), rmse(F.col("pixels"), F.col("rebuilt")).alias("rmse"))


def cumulative_variance_of(table: DataFrame) -> DataFrame:
    """Running total of the explained variance ratio over components 1..k (k rows, one window)."""
    comps = table.where(F.col("component") >= 1)
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return comps.select("component", "ratio", F.sum("ratio").over(running).alias("cumulative"))


def cumulative_variance(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
                        max_components: int = COMPONENTS) -> DataFrame:
    """Running total of explained variance ratio, the curve for choosing how many components to keep."""
    return cumulative_variance_of(pca_fit(spark, data_dir, min_count, max_components))


def _grid_rows(df: DataFrame, kind: str, number, image_id, values) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), number.cast("int").alias("number"),
                     image_id.cast("bigint").alias("image_id"), F.posexplode(values).alias("p", "value")).select(
        "kind", "number", "image_id", (F.col("p") / WIDTH).cast("int").alias("row"),
        (F.col("p") % WIDTH).cast("int").alias("col"), "value")


def grid_of(table: DataFrame, rebuilt: DataFrame, n_components: int = 24) -> DataFrame:
    """Pixel grids (row = p div 47, col = p mod 47) of the first components and of the few images in
    ``rebuilt`` with their reconstructions."""
    comps = table.where((F.col("component") >= 1) & (F.col("component") <= n_components))
    numbered = rebuilt.select("*", F.row_number().over(Window.orderBy("image_id")).alias("number"))
    return (_grid_rows(comps, "component", F.col("component"), F.lit(None), F.col("loadings"))
            .unionByName(_grid_rows(numbered, "image", F.col("number"), F.col("image_id"), F.col("pixels")))
            .unionByName(_grid_rows(numbered, "reconstruction", F.col("number"), F.col("image_id"),
                                    F.col("rebuilt"))))


def vector_to_grid(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
                   max_components: int = COMPONENTS, n_images: int = 10) -> DataFrame:
    """The table behind the eigenface panel: 24 components, 10 images and their reconstructions."""
    kept, model = _fit(spark, data_dir, min_count, max_components)
    first = kept.orderBy("image_id").limit(n_images)
    return grid_of(pca_table(spark, model), _reconstructions(first, model, spark))


def face_eigenfaces(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES,
                    max_components: int = COMPONENTS) -> DataFrame:
    """The eigenface study end to end: quarantine malformed images, keep people with enough images,
    fit the components, project and reconstruct every kept image; writes the mean and components,
    the explained variance with its running total, and the scores and reconstructions. Returns each
    kept image's reconstruction error."""
    out = Outputs(spark, "face_eigenfaces")
    checked = out.write(checked_images(spark, data_dir), "checked")
    out.write(checked.where(F.col("reason").isNotNull()).select("image_id", "person", "reason"), "quarantine")
    images = checked.where(F.col("reason").isNull()).select(
        "image_id", "person", F.col("pixels").cast("array<double>").alias("pixels"))
    kept = out.write(kept_images_of(images, min_count), "kept_images")
    model = fit_pca(kept, "pixels", max_components)
    table = out.write(pca_table(spark, model), "components")
    out.write(cumulative_variance_of(table), "explained_variance")
    rebuilt = out.write(_reconstructions(kept, model, spark).select("image_id", "person", "pixels", "scores", "rebuilt"),
                        "scores_and_reconstructions")
    return rebuilt.select("image_id", "person", rmse(F.col("pixels"), F.col("rebuilt")).alias("rmse"))


IMAGE_VECTOR_SCAN_SQL = f"""WITH f AS (SELECT DISTINCT ON (image_id) * FROM faces)
SELECT image_id, person, CAST(pixels AS DOUBLE[]) AS pixels FROM f
WHERE pixels IS NOT NULL AND len(pixels) = {PIXELS} AND len(list_filter(pixels, lambda x: x IS NULL OR isnan(x))) = 0"""
