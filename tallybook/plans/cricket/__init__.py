"""Reports over ball-by-ball cricket scores.

Unless a function says otherwise, duplicate rows count as separate balls, names must match exactly,
balls from unlisted matches are excluded, and a season is the calendar year of the match. A *knock*
is one batter's aggregated performance in one match.
"""
