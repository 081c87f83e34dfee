"""Factories for Spark ML tree estimators with the hyperparameters used by the jobs."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor


def regression_forest(
    num_trees: int = 10, max_depth: int = 5, *, max_bins: int = 120, seed: int = 0
) -> RandomForestRegressor:
    """Create a random forest regressor using variance impurity and a third of the features per split."""
    return RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        featureSubsetStrategy="auto",
        seed=seed,
        cacheNodeIds=True,
    )


def boosted_trees(
    rounds: int = 3, max_depth: int = 3, *, max_bins: int = 32, seed: int = 0
) -> GBTRegressor:
    """Create a gradient-boosted regressor with squared loss. The first tree has weight 1, the rest 0.1."""
    return GBTRegressor(
        maxIter=rounds,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=0.1,
        lossType="squared",
        seed=seed,
    )


def classification_forest(
    num_trees: int = 100, max_depth: int = 5, *, max_bins: int = 32, seed: int = 0
) -> RandomForestClassifier:
    """Create a random forest classifier using Gini impurity and sqrt(n) of the n features per split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=True,
    )
