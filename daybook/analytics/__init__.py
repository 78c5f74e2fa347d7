"""Account analytics: balance patterns, activity, money flows, approximate aggregates and models."""
