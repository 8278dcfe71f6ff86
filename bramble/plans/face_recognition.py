"""Recognising people in face images: support-vector classifiers on eigenface scores, one for each person.

A quarter of each person's images, chosen by a hash of the image id, is held out. Components and
classifiers are fitted on the rest alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.materialize import Outputs
from bramble.operators.ordering import hash_key, hash_prefix, with_position
from bramble.operators.pca import fit_pca, project
from bramble.plans.faces import COMPONENTS, MIN_IMAGES, kept_images_of, pca_table, valid_images

SEED = 42
PENALTY = 0.01


def held_out_images(images: DataFrame) -> DataFrame:
    """(image_id, held_out): the first quarter (rounded up) of each person's images in hash order."""
    ids = images.select("image_id", "person", hash_key(SEED, "image_id").alias("hash"))
    placed = with_position(ids, ["hash", "image_id"], hash_prefix(F.col("hash")), partition_by=["person"], name="place")
    counts = ids.groupBy("person").agg(F.count("*").alias("n"))
    return placed.join(counts, "person").select("image_id", (F.col("place") < F.ceil(F.col("n") / 4)).alias("held_out"))


def face_recognition(spark: SparkSession, data_dir: str, min_count: int = MIN_IMAGES, max_components: int = COMPONENTS) -> DataFrame:
    """(image_id, person, predicted) for every held-out image of people with at least ``min_count`` images.

    Also written: the components and the classifiers. A single person is always recognised.
    """
    out = Outputs(spark, "face_recognition")
    kept = out.write(kept_images_of(valid_images(spark, data_dir), min_count), "kept_images")
    images = out.write(kept.join(held_out_images(kept), "image_id"), "images")
    train, test = images.where(~F.col("held_out")), images.where("held_out")
    people = train.select("person").distinct().limit(2).count()
    if people < 2:
        return test.select("image_id", "person", F.col("person").alias("predicted"))
    model = fit_pca(train, "pixels", max_components)
    out.write(pca_table(spark, model), "components")
    scores = images.select("image_id", "person", "held_out", project(model, F.col("pixels"), spark).alias("scores"))
    scored = out.write(scores, "scores").withColumn("features", array_to_vector("scores"))
    names = StringIndexer(inputCol="person", outputCol="label", stringOrderType="alphabetAsc").fit(scored)
    labelled = names.transform(scored)
    machine = LinearSVC(regParam=PENALTY, maxIter=100)
    fitting = labelled.where(~F.col("held_out")).select("features", "label").persist()
    classifier = OneVsRest(classifier=machine, parallelism=4).fit(fitting)
    fitting.unpersist()
    classifier.write().save(out.path("classifiers"))
    found = classifier.transform(labelled.where("held_out").select("image_id", "person", "features"))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels).transform(found)
    return out.write(named.select("image_id", "person", "predicted"), "predictions")
