"""Embeddings as vectors of whole numbers, on which sums and products are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, scale: int, dimensions: int | None = None) -> DataFrame:
    """``embeddings`` with ``vector``, ``floor(scale * x)`` of every component x, in place of ``embedding``.

    Rows whose vector is null, holds a null or non-finite component, or has not
    ``dimensions`` components (where given) are left out. Components so large that
    a product of two vectors may not be exact raise an error.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = finite if dimensions is None else finite & (F.size(x) == dimensions)

    def rounded(c):
        value = F.floor(c.cast("double") * scale)
        exact = F.abs(value) * F.sqrt(F.size(x)) < 2**26
        return F.when(exact, value.cast("int")).otherwise(F.raise_error(F.lit("vector component too large")))

    kept = [F.col(f"`{c}`") for c in embeddings.columns if c not in ("embedding", "vector")]
    return embeddings.where(usable).select(*kept, F.transform(x, rounded).alias("vector"))
