"""Table pipelines and reports built from the operators: silver, gold, quality and analytics."""
