"""Regional hashtag trends on Spark: from a raw feed of posts to a published map report."""

from tagatlas.functions.tags import TagRules
from tagatlas.session import build_session

__all__ = ["TagRules", "build_session"]
