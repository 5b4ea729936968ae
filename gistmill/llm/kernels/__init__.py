"""The NumPy routines that run inside tasks, and travel with them to the executors."""

from gistmill.functions.shipping import register_module_by_value

register_module_by_value(__name__)
