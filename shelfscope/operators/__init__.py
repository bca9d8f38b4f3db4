"""DataFrame-to-DataFrame operators: scoring, competition, catalogue upkeep, reports and listings."""
