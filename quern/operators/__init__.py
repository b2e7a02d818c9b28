"""DataFrame operators: relational, missing data, statistics, grouping, ordering,
labelled series, lookups and de-duplication."""
