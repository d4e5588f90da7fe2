SELECT * FROM proposed_areas
