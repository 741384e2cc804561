"""Result writers."""

__all__ = [
           ]
