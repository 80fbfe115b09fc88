"""Model family registry and the default hyperparameter configurations for a study."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from riskloom.models.training import BoostedTrees, Learner, Logistic, Network

FAMILIES = {learner.family: learner for learner in (Logistic, BoostedTrees, Network)}

# One untuned configuration per family.
BASELINE_LEARNERS = (Logistic(), BoostedTrees(), Network())

# Hyperparameter search space. Configurations are numbered from 1 within each family.
TREE_SEARCH = (
    BoostedTrees(
        learning_rate=0.03, max_iterations=400, max_leaves=31, min_leaf_rows=40, l2=0.0
    ),
    BoostedTrees(
        learning_rate=0.05, max_iterations=300, max_leaves=31, min_leaf_rows=40, l2=0.0
    ),
    BoostedTrees(
        learning_rate=0.05, max_iterations=400, max_leaves=63, min_leaf_rows=20, l2=0.0
    ),
    BoostedTrees(
        learning_rate=0.08, max_iterations=250, max_leaves=31, min_leaf_rows=20, l2=0.0
    ),
    BoostedTrees(
        learning_rate=0.05, max_iterations=300, max_leaves=31, min_leaf_rows=80, l2=0.1
    ),
    BoostedTrees(
        learning_rate=0.03, max_iterations=500, max_leaves=63, min_leaf_rows=40, l2=0.1
    ),
)
NETWORK_SEARCH = (
    Network(
        hidden_layers=(64, 32),
        l2=1e-4,
        learning_rate=1e-3,
        batch_size=256,
        max_epochs=250,
    ),
    Network(
        hidden_layers=(128, 64),
        l2=1e-4,
        learning_rate=1e-3,
        batch_size=256,
        max_epochs=250,
    ),
    Network(
        hidden_layers=(128,),
        l2=1e-4,
        learning_rate=1e-3,
        batch_size=256,
        max_epochs=250,
    ),
    Network(
        hidden_layers=(64, 32),
        l2=1e-3,
        learning_rate=1e-3,
        batch_size=256,
        max_epochs=250,
    ),
    Network(
        hidden_layers=(128, 64),
        l2=1e-3,
        learning_rate=5e-4,
        batch_size=256,
        max_epochs=300,
    ),
    Network(
        hidden_layers=(64, 32),
        l2=1e-4,
        learning_rate=5e-4,
        batch_size=128,
        max_epochs=300,
    ),
)
SEARCH_LEARNERS = (*TREE_SEARCH, *NETWORK_SEARCH)


def create_learner(family: str, settings: Mapping[str, Any]) -> Learner:
    """Create a learner of the given family, using defaults for any omitted settings."""
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
        )
    return FAMILIES[family](**settings)


def create_learners(
    search_space: Mapping[str, Sequence[Mapping[str, Any]]],
) -> list[Learner]:
    """Create learners from a search space of the form ``{family: [settings, ...]}``."""
    if not search_space or not all(search_space.values()):
        raise ValueError(
            "A search needs at least one family, and each family at least one configuration"
        )
    return [
        create_learner(family, settings)
        for family, grid in search_space.items()
        for settings in grid
    ]


@dataclass(frozen=True)
class Lock:
    """A model configuration and decision threshold, frozen before any test data is seen."""

    learner: Learner
    threshold: float

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"A threshold must lie from 0 to 1, not at {self.threshold}"
            )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Lock":
        return cls(
            create_learner(document["model_name"], document["settings"]),
            document["threshold"],
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "model_name": self.learner.family,
            "settings": asdict(self.learner),
            "threshold": self.threshold,
        }


# Default configuration and threshold for card accounts, used by jobs that do not run their own tuning.
DEFAULT_LOCK = Lock(BoostedTrees(min_leaf_rows=80, l2=0.1), threshold=0.57)
