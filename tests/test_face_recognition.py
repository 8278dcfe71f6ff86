import hashlib
import math

import numpy as np
import pytest

from bramble.plans.face_recognition import face_recognition
from bramble.sources.schemas import FACES


def made_up_faces(spark, folder, people):
    """Each person's images are one made-up pattern of grey levels with noise."""
    rng = np.random.default_rng(1)
    rows, patterns = [], rng.random((len(people), 2914))
    for k, (person, n) in enumerate(people.items()):
        rows += [(100 * k + i, person, np.clip(patterns[k] + rng.normal(0, 0.4, 2914), 0, 1).tolist()) for i in range(n)]
    spark.createDataFrame(rows, FACES).write.parquet(f"{folder}/faces.parquet")
    return {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("people", [{"Ann": 9, "ann": 12, " Bo": 8, "few": 3}, {"Ann": 9, "few": 2}, {"few": 2}], ids=["three", "one", "none"])
def test_held_out_images_are_recognised(spark, tmp_path, people):
    faces = made_up_faces(spark, tmp_path, people)
    expected = set()
    for person in (p for p, n in people.items() if n >= 8):
        own = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, p in faces.items() if p == person)
        expected |= {(i, person) for _, i in own[:math.ceil(len(own) / 4)]}
    got = face_recognition(spark, str(tmp_path), min_count=8).collect()
    assert {(r["image_id"], r["person"]) for r in got} == expected and len(got) == len(expected)
    assert all(r["predicted"] == r["person"] for r in got)
