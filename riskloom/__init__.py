"""Build, evaluate and run default-risk classifiers on Spark."""

from riskloom.cards import ACCOUNTS
from riskloom.session import build_session
from riskloom.spec import Bands, KeyFeature, TableSpec

__all__ = ["ACCOUNTS", "Bands", "KeyFeature", "TableSpec", "build_session"]
