SELECT
    to_timestamp(floor(epoch(recebido_em) / 1800) * 1800) AS window_start,
    count(*) AS deliveries,
    count(*) FILTER (NOT loadable) AS rejected,
    count(*) FILTER (loadable AND make_timestamp(epoch_us(recebido_em))::DATE - issue_day > 7)
        AS late_invoices,
    sum(lines)::BIGINT AS qtd_itens,
    round(fsum(coalesce(goods, 0)), 2) AS valor_total
FROM {delivery_totals}
GROUP BY ALL
