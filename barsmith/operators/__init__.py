"""Table operators: indicators, signals, studies, model, universe and portfolio."""
