"""Graph algorithms implemented as iterative joins on edge tables of ``source`` and ``target`` ids.

Each loop checkpoints its state to shared scratch storage, which keeps query plans short and limits
recomputation after an executor failure to a single iteration.
"""
