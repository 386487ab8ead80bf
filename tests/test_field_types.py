"""Memory of reading the fields of many bodies at once."""

import json
import tracemalloc

import pyarrow as pa

from revlake.functions.payload import field_types


def test_bodies_of_one_shape_share_their_field_list():
    body = json.dumps({f"field_{i}": i for i in range(40)}).encode()
    tracemalloc.start()
    found = field_types.func(pa.array([body] * 3000 + [b"[1]", None]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3002 and found.null_count == 2
    assert found[2999].as_py() == sorted(({"path": f"field_{i}", "type": "number"} for i in range(40)), key=lambda f: f["path"])
    assert peak < 5_000_000
