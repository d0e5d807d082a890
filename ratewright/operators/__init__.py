"""DataFrame operators: relational steps, model training and scoring, graphs and reports."""
