"""DataFrame -> DataFrame operators: cleaning, features, population, rates,
rankings, map layers, model, quality and profiles."""
