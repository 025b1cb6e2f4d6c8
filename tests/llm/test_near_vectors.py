import numpy as np

from quarry.llm.near_vectors import BEAM, changed_copies, near_vectors, sufficient_beam, unit
from quarry.llm.small_world import Graph
from tests.llm.helpers import components


def test_graph_finds_nearly_all_close_pairs():
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(400, 24))
    points = np.repeat(centres, 8, axis=0) + chance.normal(size=(3_200, 24)) * 0.15
    points = np.concatenate((points, centres[0] + chance.normal(size=(300, 24)) * 0.05))
    points = chance.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    graph = Graph.from_bytes(Graph.build(points).to_bytes())
    found = set(zip(*(x.tolist() for x in graph.within(points, 0.9, 24))))
    wanted = set(zip(*(x.tolist() for x in np.nonzero(points @ points.T >= 0.9))))
    assert len(found & wanted) >= 0.99 * len(wanted)


def test_beam_is_widened_where_no_two_vectors_are_near():
    points = unit(np.random.default_rng(6).normal(size=(3_000, 64)))
    graph = Graph.build(points)
    # With few links left, as in a much larger graph, a narrow beam misses many vectors.
    graph.levels[0][:, 7:] = -1
    copies = changed_copies(points, 0.91, seed=8)

    def found(beam):
        row, column = graph.within(copies, 0.9, beam)
        return np.count_nonzero(row == column) / len(points)

    assert found(BEAM) < 0.97
    assert found(sufficient_beam(graph, 0.9)) >= 0.98


def test_links_equal_those_of_all_pairs(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(60, 16))
    points = np.repeat(centres, 5, axis=0) + chance.normal(size=(300, 16)) * 0.2
    points = np.concatenate((points, points[:40], 3 * points[40:50])).astype(np.float32)
    rows = [(7 * i, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0]]
    rows += [(10_000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as label", "2 as rep")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    top = components([(int(a), int(b)) for a, b in zip(*np.nonzero(near))], range(len(points)))
    out = {r.vec_id: r for r in near_vectors(df).collect()}
    assert len(out) == len(rows)
    for i in range(len(points)):
        assert (out[7 * i].n_links, out[7 * i].component_id, out[7 * i].kept) == (near[i].sum() - 1, 7 * top[i], top[i] == i)
    for i in range(len(odd)):
        assert (out[10_000 + i].n_links, out[10_000 + i].component_id, out[10_000 + i].kept) == (0, 10_000 + i, True)
    assert near_vectors(df.limit(0)).count() == 0
