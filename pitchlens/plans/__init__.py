"""Match-analysis jobs composed from the operators."""
