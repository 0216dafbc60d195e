WITH points AS (
    SELECT fuente_financiamiento, mes_doc, ano_doc, @cents(monto_recaudado)::DOUBLE AS total FROM $_municipal
    WHERE regexp_full_match(fuente_financiamiento, '[1-5]') AND mes_doc BETWEEN 1 AND 12 AND monto_recaudado >= 0
    GROUP BY 1, 2, 3
), centred AS (
    SELECT *, ano_doc - avg(ano_doc) OVER w AS x, total - avg(total) OVER w AS y
    FROM points WHERE ano_doc BETWEEN 2012 AND 2025 WINDOW w AS (PARTITION BY fuente_financiamiento, mes_doc)
), sloped AS (
    SELECT *, coalesce(sum(x * y) OVER w / nullif(sum(x * x) OVER w, 0), 0) AS slope
    FROM centred WINDOW w AS (PARTITION BY fuente_financiamiento)
), actuals AS (SELECT fuente_financiamiento, mes_doc, total AS actual FROM points WHERE ano_doc = 2026)
SELECT fuente_financiamiento, mes_doc, count(*) AS training_points, slope,
    avg(total + slope * (2026 - ano_doc)) AS forecast, actual
FROM sloped LEFT JOIN actuals USING (fuente_financiamiento, mes_doc) GROUP BY ALL
