"""Analytics operators, implemented as DataFrame transformations.

``users`` defines the population and is the source of truth for signups and experiment arms.
``events`` are cleaned events unless the argument is named ``raw``; they are only used to measure
those users' subsequent activity.
"""
