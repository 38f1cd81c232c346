"""Table I/O and the loaders that turn raw export files into typed tables."""
