SELECT * FROM opening WHERE NOT confidential
