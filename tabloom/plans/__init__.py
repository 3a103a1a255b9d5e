"""Utilities that keep jobs parallel: checkpoints, size-checked broadcasts, ordering and blocks."""
