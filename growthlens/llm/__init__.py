"""Operators that prepare text for language-model training."""

import sys

from growthlens.functions.shipping import ship_by_value

# Task code of all modules here travels with the tasks.
ship_by_value(sys.modules[__name__])
