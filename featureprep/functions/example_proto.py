"""The ``tf.train.Example`` message, built from a run-time descriptor.

Layout: ``Example{1: Features}``, ``Features{1: map<string, Feature>}``,
``Feature{oneof: 1 bytes_list, 2 float_list, 3 int64_list}``, each list a
``{1: repeated value}`` with packed numbers.  The classes come from the
installed ``protobuf`` runtime, so no generated code or TensorFlow is needed.
"""

from __future__ import annotations

from functools import lru_cache

BYTES, FLOAT, INT = "bytes", "float", "int"
KIND_OF_FIELD = {"bytes_list": BYTES, "float_list": FLOAT, "int64_list": INT}
FIELD_OF_KIND = {v: k for k, v in KIND_OF_FIELD.items()}


@lru_cache(maxsize=1)
def messages():
    """``(Example, Features, Feature)`` message classes."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto()
    fdp.name = "featureprep/example.proto"
    fdp.package = "featureprep.example"
    fdp.syntax = "proto3"
    F = descriptor_pb2.FieldDescriptorProto

    def add_list(name, ftype):
        m = fdp.message_type.add()
        m.name = name
        f = m.field.add()
        f.name, f.number, f.label, f.type = "value", 1, F.LABEL_REPEATED, ftype
        if ftype != F.TYPE_BYTES:
            f.options.packed = True

    add_list("BytesList", F.TYPE_BYTES)
    add_list("FloatList", F.TYPE_FLOAT)
    add_list("Int64List", F.TYPE_INT64)

    feat = fdp.message_type.add()
    feat.name = "Feature"
    feat.oneof_decl.add().name = "kind"
    for number, (fname, tname) in enumerate(
            [("bytes_list", "BytesList"), ("float_list", "FloatList"),
             ("int64_list", "Int64List")], start=1):
        f = feat.field.add()
        f.name, f.number, f.label, f.type = fname, number, F.LABEL_OPTIONAL, F.TYPE_MESSAGE
        f.type_name = f".featureprep.example.{tname}"
        f.oneof_index = 0

    feats = fdp.message_type.add()
    feats.name = "Features"
    entry = feats.nested_type.add()
    entry.name = "FeatureEntry"
    entry.options.map_entry = True
    k = entry.field.add()
    k.name, k.number, k.label, k.type = "key", 1, F.LABEL_OPTIONAL, F.TYPE_STRING
    v = entry.field.add()
    v.name, v.number, v.label, v.type = "value", 2, F.LABEL_OPTIONAL, F.TYPE_MESSAGE
    v.type_name = ".featureprep.example.Feature"
    mf = feats.field.add()
    mf.name, mf.number, mf.label, mf.type = "feature", 1, F.LABEL_REPEATED, F.TYPE_MESSAGE
    mf.type_name = ".featureprep.example.Features.FeatureEntry"

    ex = fdp.message_type.add()
    ex.name = "Example"
    ef = ex.field.add()
    ef.name, ef.number, ef.label, ef.type = "features", 1, F.LABEL_OPTIONAL, F.TYPE_MESSAGE
    ef.type_name = ".featureprep.example.Features"

    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    get = message_factory.GetMessageClass
    return (get(pool.FindMessageTypeByName("featureprep.example.Example")),
            get(pool.FindMessageTypeByName("featureprep.example.Features")),
            get(pool.FindMessageTypeByName("featureprep.example.Feature")))


def decode(payload: bytes):
    """``{name: (kind, values)}`` of one serialized Example.

    A feature whose oneof is unset is reported with kind ``None`` and no
    values.  Raises ``google.protobuf.message.DecodeError`` on bad bytes.
    """
    example_cls = messages()[0]
    ex = example_cls.FromString(payload)
    out = {}
    for name, feature in ex.features.feature.items():
        which = feature.WhichOneof("kind")
        if which is None:
            out[name] = (None, [])
        else:
            out[name] = (KIND_OF_FIELD[which], list(getattr(feature, which).value))
    return out


def encode_with_messages(features) -> bytes:
    """Serialize ``[(name, kind, values)]`` through the protobuf message classes."""
    example_cls = messages()[0]
    ex = example_cls()
    fmap = ex.features.feature
    for name, kind, values in features:
        lst = getattr(fmap[name], FIELD_OF_KIND[kind])
        lst.SetInParent()
        if values:
            lst.value.extend(values)
    return ex.SerializeToString(deterministic=True)


def _varint(n: int) -> bytes:
    n &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(tag: bytes, body: bytes) -> bytes:
    return tag + _varint(len(body)) + body


def _feature_bytes(kind: str, values) -> bytes:
    import struct

    if kind == BYTES:
        inner = b"".join(_field(b"\x0a", v) for v in values)
        return _field(b"\x0a", inner)
    if kind == FLOAT:
        inner = _field(b"\x0a", struct.pack(f"<{len(values)}f", *values)) if values else b""
        return _field(b"\x12", inner)
    inner = _field(b"\x0a", b"".join(_varint(v) for v in values)) if values else b""
    return _field(b"\x1a", inner)


def encode(features) -> bytes:
    """Serialize ``[(name, kind, values)]`` straight to the wire format.

    Map entries are in ascending order of the names' UTF-8 bytes; an empty
    list gives a present feature with no values.  The bytes equal the
    protobuf serialization whenever no name is a prefix of another (where
    the protobuf runtime orders entries differently), and no message objects
    are built.  Bytes values must be ``bytes``.
    """
    entries = []
    for name, kind, values in sorted(features, key=lambda f: f[0].encode("utf-8")):
        key = _field(b"\x0a", name.encode("utf-8"))
        entries.append(_field(b"\x0a", key + _field(b"\x12", _feature_bytes(kind, values))))
    body = b"".join(entries)
    return _field(b"\x0a", body) if body else b""
