"""The jobs that chain training with scoring and with the choice of settings, on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
from reelrank.plans import ingest


def test_manifest_and_raw_copies(spark, odd, tmp_path):
    root = str(tmp_path)
    sources = spark.read.parquet(f"{odd}/sources.parquet").collect()
    manifest = {(r.url, r.dataset): r for r in ingest.build_source_manifest(spark, odd, root).collect()}
    assert {k: r.listed for k, r in manifest.items()} == {
        (s.url, s.dataset): sum((o.url, o.dataset) == (s.url, s.dataset) for o in sources) for s in sources
    }
    assert all((r.raw_path, r.stage_dir) == (f"{root}/raw/{d}.zip", f"{root}/tables/{d}") for (_, d), r in manifest.items())
    bodies = {r.url: bytes(r.content) for r in spark.read.parquet(f"{odd}/archives.parquet").where("status = 200").collect()}
    copies = ingest.archive_raw_copies(spark, odd, root).collect()
    assert {(c.url, c.dataset) for c in copies} == {k for k in manifest if bodies.get(k[0])}
    for c in copies:
        with open(c.path, "rb") as f:
            assert f.read() == bodies[c.url]
