"""A whole run against its own computed rows finished by plain loops, and against a run over the raw layers."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest

from gridweave.plans import batch, layers, model_run
from gridweave.plans.layers import ingest
from gridweave.plans.recipes import recipe_inputs, selected
from gridweave.sources.layers import stored_layer
from gridweave.sources.tables import Tables

KEY = ["domain", "code", "region_id", "col", "row"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(request, spark, data_dir, tmp_path_factory):
    folder, out = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("run") / "out")
    return folder, out, model_run.model_ready_run(spark, folder, out_dir=out).collect()


def by_key(rows):
    found = {tuple(r[k] for k in KEY): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_stored_layers_give_the_surrogates_of_raw_layers(spark, run):
    folder, out, _ = run
    made = by_key(spark.read.parquet(f"{out}/_computed").collect())
    t = Tables(spark, folder)
    raw = by_key(batch.compute_recipes(spark, folder, batch.C.load_grid(t), batch.generated_recipes(t)).collect())
    assert made.keys() == raw.keys()
    for key, r in raw.items():
        for sum_ in ("numer", "denom"):
            assert made[key][sum_] == pytest.approx(r[sum_], rel=1e-8, abs=1e-8)


def test_rows_are_blended_filled_and_normalized(spark, run):
    folder, out, rows = run
    t = Tables(spark, folder)
    inputs = recipe_inputs(selected(t.surrogate_recipes))
    wanted = [(r["domain"].upper(), r["code"]) for r in selected(t.surrogate_recipes).where("generate and code is not null").collect()]
    regions = defaultdict(lambda: defaultdict(dict))
    for r in spark.read.parquet(f"{out}/_computed").collect():
        if not r["denom"] < 0.0005:
            regions[r["domain"], r["code"]][r["region_id"]][r["col"], r["row"]] = r["frac"]
    for name in wanted:
        terms = inputs[name].terms
        for region in set.intersection(*({*regions.get(s, {})} for _, s in terms)) if terms else ():
            cells = {c for _, s in terms for c in regions[s][region]}
            regions[name][region] = {c: sum(w * regions[s][region].get(c, 0.0) for w, s in terms) for c in cells}
    excluded = {r["region_id"].strip() for r in t.region_exclusions.collect()}
    want = {}
    for name in wanted:
        chain = [name, *(f for f in inputs[name].fallbacks if f)]
        for region in {r for s in chain for r in regions.get(s, {})}:
            source = next(s for s in chain if region in regions.get(s, {}))
            total = sum(regions[source][region].values())
            scale = total if region not in excluded and total and abs(total - 1) > 0.0005 else 1.0
            want.update({(*name, region, *cell): (*source, frac / scale) for cell, frac in regions[source][region].items()})
    found = by_key(rows)
    assert found.keys() == want.keys()
    for key, (domain, code, frac) in want.items():
        assert (found[key]["source_domain"], found[key]["source_code"]) == (domain, code)
        assert found[key]["frac"] == pytest.approx(frac, rel=1e-9, abs=1e-12)


def test_files_have_headers_rows_and_comments(spark, run):
    folder, out, rows = run
    manifest = {r["file_name"]: r for r in spark.read.parquet(f"{out}/_manifest").collect()}
    assert {f for f in os.listdir(out) if f.endswith(".txt")} == set(manifest)
    data = {}
    for name, entry in manifest.items():
        with open(os.path.join(out, name)) as f:
            lines = f.read().split("\n")[:-1]
        assert len(lines) == entry["n_lines"] and lines[0].startswith("#GRID\tna12_520x450\t") and lines[1].startswith(f"#SRGDESC={entry['surrogate_code']},")
        for line in lines:
            if not line.startswith("#"):
                code, region, col, row, frac = line.split("\t")[:5]
                data[entry["domain"], int(code), region, int(col), int(row)] = float(frac)
    assert data == {k: pytest.approx(r["frac"], abs=1e-10) for k, r in by_key(rows).items()}


def test_output_is_not_overwritten_unless_asked(spark, run):
    folder, out, _ = run
    with pytest.raises(FileExistsError):
        model_run.model_ready_run(spark, folder, out_dir=out)


def test_missing_surrogates_are_reported():
    I = model_run.Inputs
    inputs = {("USA", 1): I(fallbacks=[None, ("CAN", 5)]), ("USA", 2): I(terms=[(1.0, ("USA", 2))])}
    assert model_run.missing_inputs(inputs, dict.fromkeys(inputs)) == [
        ("USA", 1, "unknown_surrogate", "fallback 1"), ("USA", 1, "surrogate_not_in_run", "fallback 2: CAN 5"), ("USA", 2, "circular_formula", "")]


def test_reads_of_an_area_return_all_features_that_meet_it(spark, small, tmp_path):
    t = Tables(spark, small)
    report = ingest(t, ["road_links", "nothing", "point_sites"], str(tmp_path))
    assert [r[-1] for r in report] == ["loaded", "missing", "loaded"] and report[0][1] == t.road_links.count()
    area = {"min_x": 0.0, "min_y": -500_000.0, "max_x": 900_000.0, "max_y": 500_000.0}
    found = {r["link_fid"] for r in stored_layer(spark, str(tmp_path / "road_links"), area).collect()}
    want = set()
    for r in t.road_links.select("link_fid", "geom").collect():
        points = [p for path in r["geom"] or [] for p in path]
        if points and min(p["x"] for p in points) <= 900_000 and max(p["x"] for p in points) >= 0 and min(p["y"] for p in points) <= 500_000 and max(p["y"] for p in points) >= -500_000:
            want.add(r["link_fid"])
    assert found == want and want


def test_each_shape_is_prepared_once(spark, small, tmp_path, monkeypatch):
    """Ordering a layer by place does not prepare its shapes a second time."""
    prepare, notes = layers.ingest_layer, tmp_path / "notes"
    notes.mkdir()
    folder = str(notes)

    def counted(layer, *more):
        def note(batches):
            for b in batches:
                with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as file:
                    file.write(str(b.num_rows))
                yield b

        ready = prepare(layer, *more)
        return ready.mapInArrow(note, ready.schema)

    monkeypatch.setattr(layers, "ingest_layer", counted)
    report = ingest(Tables(spark, small), ["block_groups"], str(tmp_path / "layers"))
    assert sum(int(file.read_text()) for file in notes.iterdir()) == report[0][1] > 0
