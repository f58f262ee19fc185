"""Models that replace fixed cleaning rules, each evaluated against its rule on a holdout set."""
