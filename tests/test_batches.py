"""What a task needs for a batch: time for a step of training, memory for a slice of pictures."""

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loom.operators import encoders as E
from loom.operators.augment import color_jitter_augment, overlay_heatmaps
from loom.operators.networks import AttentionNetwork, DenseNetwork, RecurrentNetwork
from loom.operators.training import _step, _update
from loom.plans import face_jobs


def shortest(run, times=7):
    """Seconds of the fastest run."""
    found = []
    for _ in range(times):
        began = time.perf_counter()
        run()
        found.append(time.perf_counter() - began)
    return min(found)


@pytest.mark.parametrize("network", [AttentionNetwork(8192, 1024, 24, 2, 5), RecurrentNetwork(8192, 32, 16, 2, True)])
def test_a_step_costs_no_more_than_gradient_and_update(network):
    ids = pa.array([[3, 1, 2], [5]], pa.list_(pa.int32()))
    one = isinstance(network, RecurrentNetwork)
    batch = pa.RecordBatch.from_pydict({"ids": ids, "words": ids, "endings": ids, "label": pa.array([0, 1]) if one else pa.array([[0, 1, 2], [1]])})
    state = np.stack([network.start(1), *np.zeros((2, network.size))])
    parts = shortest(lambda: network.totals(state[0], batch, True)) + shortest(lambda: _update(state, state[0], 1, 0.0))
    assert shortest(lambda: _step(network, state, batch, True, 1, 0.0)) < 2.5 * parts


def test_rows_read_together_equal_rows_read_alone():
    draw = np.random.default_rng(4)
    rows = [draw.integers(0, 50, n).tolist() for n in (7, 0, 1, 12, 7)]
    for gated in (False, True):
        network = RecurrentNetwork(50, 8, 4, 2, gated)
        weights, totals = network.start(3), 0
        for row in [[r] for r in rows] + [rows]:
            batch = pa.RecordBatch.from_pydict({"ids": pa.array(row, pa.list_(pa.int32())), "label": pa.array([1] * len(row))})
            found = network.totals(weights, batch, True)
            totals = totals + found if len(row) == 1 else totals - found
        assert np.abs(totals).max() < 1e-12


def test_pictures_as_bytes_teach_the_same():
    values, draw = np.linspace(-1, 1, 256), np.random.default_rng(2)
    pixels, label = draw.integers(0, 256, (9, 30)), pa.array(draw.integers(0, 3, 9))
    small = pa.RecordBatch.from_pydict({"x": pa.array((pixels - 128).tolist(), pa.list_(pa.int8())), "label": label})
    large = pa.RecordBatch.from_pydict({"x": pa.array(values[pixels].tolist()), "label": label})
    plain = DenseNetwork(30, (), 3)
    assert (DenseNetwork(30, (), 3, values).totals(plain.start(1), small, True) == plain.totals(plain.start(1), large, True)).all()


def plain_layer(picture, bias, filters):
    """The responses of a layer, one filter position after the other."""
    _, height, width = picture.shape
    framed, total = np.pad(picture, ((0, 0), (1, 1), (1, 1))), np.repeat(bias[:, None], height * width, axis=1)
    for y in range(3):
        for x in range(3):
            total += filters[:, :, y, x] @ framed[:, y:y + height, x:x + width].reshape(len(picture), -1)
    return np.maximum(total, 0).reshape(len(bias), height // 2, 2, width // 2, 2).max(axis=(2, 4))


def test_encoder_layers_are_right_and_quick():
    draw = np.random.default_rng(8)
    picture, bias, filters = (draw.normal(size=s).astype(np.float32) for s in ((3, 224, 224), (8,), (8, 3, 3, 3)))
    layer = lambda: E.largest(E.respond(picture, bias, filters))
    assert layer() == pytest.approx(plain_layer(picture, bias, filters), abs=1e-4)
    assert shortest(layer) < 0.75 * shortest(lambda: plain_layer(picture, bias, filters))


class Direct:
    """Stands in for a DataFrame and hands out the function that its tasks would run."""

    def mapInArrow(self, run, schema):
        return run


def most_memory(run, batch):
    """The most MB in use while the results of a large batch are passed on one by one."""
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in run(iter([batch]))) == batch.num_rows
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def made_up(rows, size):
    return pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * size, dtype=np.int32) % 256), size).cast(pa.list_(pa.int32()))


def test_overlays_of_a_large_batch_need_little_memory():
    ids = pa.array(np.arange(1500))
    batch = pa.RecordBatch.from_pydict({"map_id": ids, "row_id": ids, "target_class": ids.cast(pa.int32()), "heat": made_up(1500, 36), "pixels": made_up(1500, 2304)})
    assert most_memory(overlay_heatmaps(Direct(), "heat", 6, 6, "pixels", 48, 48), batch) < 30


def test_jitter_of_a_large_batch_needs_little_memory():
    batch = pa.RecordBatch.from_pydict({"row_id": pa.array(np.arange(1500)), "pixels": made_up(1500, 2304)})
    assert most_memory(color_jitter_augment(Direct(), "pixels", 2304, 1, 0), batch) < 30


def test_training_pictures_take_a_byte_a_pixel(spark, small_dir):
    faces, small = (rows(spark, small_dir) for rows in (face_jobs.training_faces, face_jobs.training_pictures))
    assert small.dtypes == [("row_id", "bigint"), ("pixels", "array<tinyint>")]
    for job in (face_jobs.affine_augment, face_jobs.color_jitter_augment, face_jobs.cutout_noise_augment):
        assert "tinyint" in job(spark, small_dir)._jdf.queryExecution().analyzed().toString()
    jittered = (color_jitter_augment(table, "pixels", 2304, 1, 0).orderBy("row_id").collect() for table in (faces, small))
    assert next(jittered) == next(jittered) != []
