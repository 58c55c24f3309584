"""DataFrame-to-DataFrame operators: relational, ordering, statistics, reshaping and maintenance."""
