"""Engine remaining useful life (RUL): sensor logs, labels, the RUL model and scoring of streaming feeds."""
