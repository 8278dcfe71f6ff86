import numpy as np
import pyarrow as pa
import pytest

from bramble.operators import pca
from bramble.plans import faces
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_scan_and_filter_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(faces.image_vector_scan(spark, data_dir), faces.IMAGE_VECTOR_SCAN_SQL, data_dir)
    assert_matches(faces.min_group_size_filter(spark, data_dir), faces.MIN_GROUP_SIZE_FILTER_SQL, data_dir)


def _kept_matrix(spark, data_dir, min_count):
    rows = faces.kept_images_of(faces.valid_images(spark, data_dir), min_count).orderBy("image_id").collect()
    return [r["image_id"] for r in rows], np.array([r["pixels"] for r in rows], dtype=float)


def test_pca_matches_numpy_and_reconstructs_full_rank(spark, sf_small):
    min_count = 5
    ids, x = _kept_matrix(spark, sf_small, min_count)
    n = len(ids)
    assert n >= 10
    table = {r["component"]: r for r in faces.pca_fit(spark, sf_small, min_count, 150).collect()}
    k = min(150, n - 1)
    assert sorted(table) == list(range(k + 1))
    mu = x.mean(axis=0)
    assert np.allclose(table[0]["loadings"], mu, atol=1e-12)
    u, s, vt = np.linalg.svd(x - mu, full_matrices=False)
    eig = s ** 2 / (n - 1)
    total = ((x - mu) ** 2).sum() / (n - 1)
    for j in range(1, min(k, 8) + 1):
        v = vt[j - 1] * np.sign(vt[j - 1][np.argmax(np.abs(vt[j - 1]))])
        assert table[j]["variance"] == pytest.approx(eig[j - 1], rel=1e-8)
        assert table[j]["ratio"] == pytest.approx(eig[j - 1] / total, rel=1e-8)
        assert np.allclose(table[j]["loadings"], v, atol=1e-6)
    scores = {r["image_id"]: r["scores"] for r in faces.pca_transform(spark, sf_small, min_count, 150).collect()}
    z = np.array([scores[i] for i in ids])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(z[:, :3].var(axis=0, ddof=1), eig[:3], rtol=1e-8)
    # k = n - 1 reaches the rank of the centred images, so the input comes back.
    errors = [r["rmse"] for r in faces.pca_reconstruct(spark, sf_small, min_count, 150).collect()]
    assert len(errors) == n and max(errors) < 1e-9
    cum = [r["cumulative"] for r in faces.cumulative_variance(spark, sf_small, min_count, 150).orderBy("component").collect()]
    assert all(a <= b + 1e-15 for a, b in zip(cum, cum[1:])) and cum[-1] == pytest.approx(1.0)


def test_fewer_components_leave_a_reconstruction_error(spark, sf_small):
    errors = [r["rmse"] for r in faces.face_eigenfaces(spark, sf_small, 5, 3).collect()]
    assert errors and min(errors) > 0


def test_grid_layout(spark, sf_small):
    grid = faces.vector_to_grid(spark, sf_small, 5, 4)
    counts = {r["kind"]: r["count"] for r in grid.groupBy("kind").count().collect()}
    assert counts == {"component": 4 * faces.PIXELS, "image": 10 * faces.PIXELS, "reconstruction": 10 * faces.PIXELS}
    assert grid.agg({"row": "max"}).collect()[0][0] == 61 and grid.agg({"col": "max"}).collect()[0][0] == 46


def test_default_threshold_keeps_nobody_at_small_scale(spark, sf_small):
    assert faces.pca_fit(spark, sf_small).count() == 0
    assert faces.face_eigenfaces(spark, sf_small).count() == 0


def test_batches_of_images_are_read_in_place_and_in_blocks():
    images = pa.array([np.full(3, float(i)) for i in range(pca.BLOCK_ROWS + 5)])
    blocks = list(pca._blocks(images))
    assert [len(b) for b in blocks] == [pca.BLOCK_ROWS, 5]
    assert all(np.shares_memory(b, images.flatten().to_numpy()) for b in blocks)
    assert pca._mapped(images, 2, lambda x: x[:, :2] + 1).to_pylist() == [[i + 1.0] * 2 for i in range(len(images))]
