"""reelhouse: a Spark warehouse loader for film metadata and user reviews.

Turns tables of fetched listing pages, review pages and metadata API responses
into an eight-table warehouse (genre, movie, movie_genre, actor, director,
movie_cast, movie_direction, review), with staging, constraint checks,
replay-safe loading and weekly tracking of popular films.
"""

__version__ = "0.1.0"
