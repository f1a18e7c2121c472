"""DataFrame -> DataFrame operators: the ranking chain, quality reports, distributions, tags."""

from . import distribution, quality, response, tags

__all__ = ["distribution", "quality", "response", "tags"]
