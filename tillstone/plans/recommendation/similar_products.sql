SELECT * FROM featured_ranking
