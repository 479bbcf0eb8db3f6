"""Row-by-row Python reference implementations of the network and the fitted models."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from operator import itemgetter

import numpy as np

from cartcast.names import CART_STAGES, CLIENT, DAY, SESSION_KEY, STAGES
from tests.support.compare import Row

get_session_key = itemgetter(*SESSION_KEY)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def select_columns(
    rows: Iterable[Row], *columns: str, **constants: object
) -> list[Row]:
    return [{column: row[column] for column in columns} | constants for row in rows]


def compute_decision(row: Row) -> str:
    rounded = {stage: round(row[stage], 4) for stage in STAGES}
    top_stage = max(rounded, key=rounded.get)
    return top_stage if rounded[top_stage] > 0.5 and top_stage in CART_STAGES else "n/a"


def fit_isotonic(points: Iterable[tuple[float, bool]]) -> dict[float, float]:
    """Return the fitted rate for each distinct score using the pool adjacent violators algorithm."""
    targets = defaultdict(list)
    for score, is_positive in points:
        targets[score].append(is_positive)
    blocks: list[tuple[list, list]] = []
    for score in sorted(targets):
        scores, pooled = [score], targets[score]
        while blocks and np.mean(blocks[-1][1]) >= np.mean(pooled):
            lower_scores, lower_targets = blocks.pop()
            scores, pooled = lower_scores + scores, lower_targets + pooled
        blocks.append((scores, pooled))
    return {
        score: float(np.mean(pooled)) for scores, pooled in blocks for score in scores
    }


class PlainScorer:
    """Score feature vectors loaded by ``run_definition``, which runs a SQL definition by name."""

    def __init__(
        self, weights: list[Row], run_definition: Callable[[str], list[Row]]
    ) -> None:
        self.tensors = {
            w["tensor_name"]: np.reshape(w["weights"], w["shape"]) for w in weights
        }
        self.users = {
            row[CLIENT]: row["user_features"] for row in run_definition("user_vectors")
        }
        self.stages = {
            get_session_key(r): r["stage_name"]
            for r in run_definition("session_stage_labels")
        }
        self.visits = {
            (row[CLIENT], row[DAY]) for row in run_definition("parse_user_features")
        }
        self.hits = sorted(
            run_definition("hit_vectors"), key=itemgetter("hit_position")
        )
        self.sessions = run_definition("previous_session_inputs")
        self.sessions.sort(key=itemgetter("session_position"))

    def step(self, layer: str, x: Iterable[float], state: tuple | None) -> tuple:
        h, c = state or np.zeros((2, 30))
        param_names = ("weight_ih", "bias_ih", "weight_hh", "bias_hh")
        weight_ih, bias_ih, weight_hh, bias_hh = (
            self.tensors[f"{layer}.{p}"] for p in param_names
        )
        i, f, g, o = (weight_ih @ x + bias_ih + weight_hh @ h + bias_hh).reshape(4, -1)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        return sigmoid(o) * np.tanh(c), c

    def encodings(self, zeroed_slot: int | None = None) -> dict[tuple, np.ndarray]:
        states = {}
        for hit in self.hits:
            x = [
                v * (slot != zeroed_slot)
                for slot, v in enumerate(hit["hit_features"], start=1)
            ]
            states[get_session_key(hit)] = self.step(
                "lstm1", x, states.get(get_session_key(hit))
            )
        return {session_key: h for session_key, (h, _) in states.items()}

    def score(self, zeroed_slot: int | None = None) -> list[Row]:
        """Return scored sessions with their probabilities, ``hidden`` activations and stage labels."""
        encodings = self.encodings(zeroed_slot)
        states = {}
        scored_rows = []
        for row in self.sessions:
            client = row[CLIENT]
            session_key = get_session_key(row)
            if client in self.users:
                x = [
                    *row["previous_stage"],
                    *row["previous_features"],
                    *encodings[session_key],
                ]
                states[client] = self.step("lstm2", x, states.get(client))
                fc1_input = [*self.users[client], *states[client][0]]
                hidden = np.maximum(
                    0, self.tensors["fc1.weight"] @ fc1_input + self.tensors["fc1.bias"]
                )
                outputs = sigmoid(
                    self.tensors["fc2.weight"] @ hidden + self.tensors["fc2.bias"]
                )
                extra_columns = {
                    "hidden": hidden,
                    "stage_name": self.stages[session_key],
                }
                scored_rows.append(
                    row
                    | dict(zip(STAGES, outputs.tolist(), strict=True))
                    | extra_columns
                )
        return scored_rows

    @cached_property
    def scores(self) -> list[Row]:
        return self.score()

    @cached_property
    def last_scores(self) -> dict[str, Row]:
        return {row[CLIENT]: row for row in self.scores}

    def predictions(self, day: date) -> list[Row]:
        visitor_scores = (
            row
            for client, row in self.last_scores.items()
            if (client, day) in self.visits
        )
        return select_columns(visitor_scores, CLIENT, *STAGES, prediction_date=day)

    def statistics(self, day: date) -> Row:
        rows = self.predictions(day)
        counts = {stage: sum(row[stage] > 0.5 for row in rows) for stage in STAGES}
        return {"prediction_date": day, "total_predictions": len(rows)} | counts
