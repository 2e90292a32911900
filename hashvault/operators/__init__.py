"""Generic DataFrame operators: per-key picks, staging, vault loaders, temporal operators, marts, checks."""
