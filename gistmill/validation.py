"""Validate settings before any Spark job starts."""


def require_at_least(minimum: float, **settings: float) -> None:
    """Raise ValueError, naming the setting, unless each one is at least ``minimum``."""
    for name, value in settings.items():
        if not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_above(bound: float, **settings: float) -> None:
    """Raise ValueError, naming the setting, unless each one exceeds ``bound``."""
    for name, value in settings.items():
        if not value > bound:
            raise ValueError(f"{name} must be above {bound}, got {value}")
