WITH directed AS (
    SELECT stock_code, features::DOUBLE[] AS features FROM product_factors
    WHERE list_max(features) > 0
), compared AS (
    SELECT a.stock_code, b.stock_code AS similar_code,
        list_cosine_similarity(a.features, b.features) AS similarity
    FROM directed AS a JOIN directed AS b ON a.stock_code <> b.stock_code
)
SELECT stock_code, (row_number() OVER (
        PARTITION BY stock_code ORDER BY round(similarity, 9) DESC, similar_code))::INT AS position,
    similar_code, similarity
FROM compared
QUALIFY position <= 10
