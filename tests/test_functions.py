import gzip
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from featureprep.functions import example_proto, layers
from featureprep.functions.crc32c import crc32c, crc32c_many, mask
from featureprep.functions.farmhash import fingerprint64
from featureprep.sources.records import (
    CHECKSUM,
    OK,
    TRUNCATED,
    _python_lists,
    decompress,
    frame,
    frame_payloads,
    unpack,
)

# The one-record file of three features, as serialized by the protobuf package.
SAMPLE_PAYLOAD = bytes.fromhex(
    "0a4e0a1c0a0866656174757265301210120e0a0c00000000cdcccc3dcdcc4c3e"
    "0a1b0a086665617475726531120f0a0d0a01610a000a000a01630a0164"
    "0a110a08666561747572653212050a030a0162")
SAMPLE_FILE = (bytes.fromhex("5000000000000000") + bytes.fromhex("940f9b82") + SAMPLE_PAYLOAD
               + bytes.fromhex("538b0820"))


@pytest.mark.parametrize("data,expected", [
    (b"", 11160318154034397263), (b"b", 11795596070477164822), (b"d", 4470636696479570465),
    (b"z", 15605885941449482137), (b"x" * 5, 4353426961065742888),
    (b"x" * 12, 2344409068416288835), (b"x" * 20, 8233088228747857348),
    (b"x" * 40, 17003596230054984852), (b"x" * 100, 6590480085648050719),
])
def test_fingerprint64_known_values(data, expected):
    assert fingerprint64(data) == expected


def test_crc32c_check_value_and_vector_form():
    assert crc32c(b"123456789") == 0xE3069283
    rng = np.random.default_rng(3)
    items = [b""] + [rng.integers(0, 256, n).astype(np.uint8).tobytes()
                     for n in rng.integers(0, 700, 200)]
    lens = np.array([len(x) for x in items])
    got = crc32c_many(b"".join(items), np.cumsum(lens) - lens, lens)
    assert [int(g) for g in got] == [crc32c(x) for x in items]


def test_example_codec_matches_sample_bytes():
    parsed = example_proto.decode(SAMPLE_PAYLOAD)
    assert parsed["feature1"] == ("bytes", [b"a", b"", b"", b"c", b"d"])
    assert parsed["feature2"] == ("bytes", [b"b"])
    assert parsed["feature0"][0] == "float"
    assert np.allclose(parsed["feature0"][1], [0.0, 0.1, 0.2])
    again = example_proto.encode([(k, *parsed[k]) for k in sorted(parsed)])
    assert again == SAMPLE_PAYLOAD


def test_framing_of_sample_file():
    assert frame_payloads([SAMPLE_PAYLOAD]) == SAMPLE_FILE
    starts, lengths, status, bad = frame(SAMPLE_FILE)
    assert status == OK and bad is None and list(lengths) == [80]
    assert mask(crc32c(SAMPLE_PAYLOAD)) == struct.unpack("<I", bytes.fromhex("538b0820"))[0]


def test_framing_stops_at_first_failure():
    good = frame_payloads([b"one", b"", b"three"])
    assert frame(good)[2:] == (OK, None)
    assert frame(b"")[2:] == (OK, None)
    cut = good[:-2]
    starts, lengths, status, bad = frame(cut)
    assert (status, len(lengths)) == (TRUNCATED, 2) and bad == len(frame_payloads([b"one", b""]))
    flipped = bytearray(good)
    flipped[12] ^= 0xFF  # a corrupted payload byte of the first record
    assert frame(bytes(flipped))[2:] == (CHECKSUM, 0)
    bad_len = bytearray(good)
    bad_len[16 + 3] ^= 0x01  # length of the second record, guarded by its checksum
    starts, lengths, status, bad = frame(bytes(bad_len))
    assert (status, len(lengths), bad) == (CHECKSUM, 1, 16 + 3)
    assert frame(good[:5])[2:] == (TRUNCATED, 0)


def test_gzip_cut_off_yields_prefix():
    data = frame_payloads([b"a" * 1000, b"b" * 1000])
    packed = gzip.compress(data)
    assert unpack(packed, "gzip") == (data, OK)
    partial, status = unpack(packed[: len(packed) // 2], "gzip")
    assert data.startswith(partial) and status == TRUNCATED
    assert decompress(packed, "gzip") == data
    assert decompress(packed[: len(packed) // 2], "gzip") == partial


def test_checksums_of_a_large_file_need_little_memory():
    data = frame_payloads([bytes(1000)] * 8000)
    tracemalloc.start()
    try:
        assert frame(data)[2] == OK
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_layer_norm_and_residual_block_values():
    spec, params = layers.init_resnet(np.random.default_rng(0), 4, 4, 0.0)
    params["0.kernel"] = np.eye(4)
    params["1.kernel"] = np.eye(4)
    x = np.array([[1.0, -2.0, 3.0, -4.0]])
    _, cache = layers.forward(spec, params, x)
    assert np.allclose(cache["block"][0], [0.390553, -0.650922, 1.432029, -1.171660], atol=1e-6)
    xhat = layers._norm(np.array([[1.0, 2.0, 3.0, 4.0]]), axis=1)[0]
    assert np.allclose(xhat[0], [-1.341104, -0.447035, 0.447035, 1.341104], atol=1e-6)


def test_evaluation_fixture():
    y = np.array([1.0, 0.0, 1.0, 0.0])
    p = np.array([0.9, 0.2, 0.5, 0.6])
    assert layers.bce(p, y).mean() == pytest.approx(0.484485, abs=1e-6)
    assert ((p > 0.5) == (y == 1)).mean() == 0.5


@pytest.mark.parametrize("make", [
    lambda r: layers.init_dense(r, 5, [4, 3]),
    lambda r: layers.init_dense(r, 5, [4, 3], batch_norm=True, layer_norm=True),
    lambda r: layers.init_resnet(r, 5, 6, 0.0),
])
def test_gradients_match_finite_differences(make):
    rng = np.random.default_rng(1)
    spec, params = make(rng)
    for k in params:
        params[k] = params[k] + rng.normal(scale=0.3, size=params[k].shape)
    x, y = rng.normal(size=(10, 5)), (rng.random(10) > 0.5).astype(float)

    def loss(pr):
        p, _ = layers.forward(spec, pr, x, training=True, rng=np.random.default_rng(0))
        return layers.bce(p, y, clip=False).mean()
    p, cache = layers.forward(spec, params, x, training=True, rng=np.random.default_rng(0))
    grads = layers.backward(spec, params, cache, p, y, 1 / len(y))
    for name, g in grads.items():
        flat = params[name].reshape(-1)
        for i in range(0, flat.size, max(1, flat.size // 5)):
            up = {k: v.copy() for k, v in params.items()}
            down = {k: v.copy() for k, v in params.items()}
            up[name].reshape(-1)[i] += 1e-6
            down[name].reshape(-1)[i] -= 1e-6
            numeric = (loss(up) - loss(down)) / 2e-6
            assert g.reshape(-1)[i] == pytest.approx(numeric, abs=1e-6)


def test_streamed_framing_agrees_with_whole_file_framing():
    import io

    from featureprep.sources.records import stream_records

    good = frame_payloads([bytes([i]) * i for i in range(40)])
    cases = [good, good[:-7], good[:3], b""]
    flipped = bytearray(good)
    flipped[len(frame_payloads([b""] + [bytes([1])])) + 13] ^= 0x20  # corrupt a payload byte
    cases.append(bytes(flipped))
    for data in cases:
        starts, lengths, status, bad = frame(data)
        whole = [data[s:s + n] for s, n in zip(starts.tolist(), lengths.tolist())]
        streamed, final = [], None
        for item in stream_records(io.BytesIO(data), batch_records=7):
            if item[0] == "records":
                assert item[1] == len(streamed)
                streamed.extend(item[2])
            else:
                final = item
        assert streamed == whole
        assert final == ("status", status, bad, len(whole))


def test_gzip_parts_and_damage():
    import gzip

    from featureprep.sources.records import unpack

    data = bytes(range(256)) * 300
    one, two = gzip.compress(data), gzip.compress(b"more")
    assert unpack(one + two, "gzip") == (data + b"more", "ok")
    assert unpack(b"", "gzip") == (b"", "ok")
    # Damage made for the test: a wrong trailer, a missing one, and a cut-off part.
    wrong = one[:-8] + bytes(8)
    assert unpack(wrong, "gzip") == (data, "checksum")
    assert unpack(one[:-3], "gzip") == (data, "truncated")
    assert unpack(one + two[:10], "gzip") == (data, "truncated")


@pytest.mark.parametrize("kind, rows", [
    (pa.binary(), [[b"a", b""], None, [], [b"\xff\0", b"long " * 9], [b"z"]]),
    (pa.binary(), [[b"a", None], None, [b"b"], []]),
    (pa.int64(), [[2 ** 62 + 1], [], None, [-1, 0], [7]]),
    (pa.int64(), [[None, 2 ** 62 + 1], None]),
    (pa.float32(), [None, [0.5, float("inf")], [], [1.25]]),
    (pa.binary(), [None, [], None]),
])
def test_python_lists_equal_those_of_arrow(kind, rows):
    column = pa.array(rows, pa.list_(kind))
    for at in range(len(rows) + 1):
        for part in (column.slice(at), column.slice(0, at)):
            assert _python_lists(part) == part.to_pylist()


def test_checksums_of_a_block_make_no_copy_per_byte():
    data = bytes(range(256)) * 4000
    starts, sizes = np.arange(0, len(data), 500), np.full(len(data) // 500, 500)
    crc32c_many(data, starts, sizes)
    tracemalloc.start()
    crc32c_many(data, starts, sizes)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(data)
